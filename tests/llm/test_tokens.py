import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from starling.llm import byte_bpe, token_counts
from starling.session import work_location

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def _texts():
    pick = random.Random(2)
    odd = list("ab 1\n\t!'é漢🙂\x1c\x85 　​") + [" the", "'s", "  ", "<|endoftext|>"]
    return ["", "a" * 3000, "no-break space"] + ["".join(pick.choices(odd, k=pick.randint(1, 40))) for _ in range(500)]


def test_encoding_equals_the_rank_library_and_decodes_back():
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        content = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    other = tiktoken.Encoding("other", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coder = byte_bpe.ByteBpe(content)
    for text, (ids, starts) in zip(_texts(), coder.encode(_texts())):
        assert ids.tolist() == other.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()
        assert starts.tolist() == [len(coder.decode(ids[:k]).decode(errors="ignore")) for k in range(len(ids))]


def test_workers_remember_few_characters_and_no_whole_texts():
    with open(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        coder = byte_bpe.ByteBpe(file.read())
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), "rb") as file:
        counter = token_counts.JsonCounter(file.read())
    for k in range(60):
        texts = [f"{k} \x1c" + "long text " * 5000, " ".join(f"word{k}x{i}" for i in range(9000))]
        ids = [ids for ids, _ in coder.encode(texts)]
        assert [coder.decode(i).decode() for i in ids] == texts
        counter.count(texts)
        for cache, most in ((coder.known, byte_bpe.REMEMBERED), (counter.known, token_counts.REMEMBERED)):
            assert sum(map(len, cache)) < most + 200_000 and max(map(len, cache)) < 20


def test_decoding_needs_the_byte_table_alone(docs):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    ids = byte_bpe.encode_documents(docs(["é漢 one", None, "x" * 1_000_000]), path)
    found = ids.select("doc_id", byte_bpe.decoded(ids["ids"], path).alias("b")).orderBy("doc_id").collect()
    assert [bytes(r.b).decode() for r in found] == ["é漢 one", "", "x" * 1_000_000]
    assert byte_bpe.round_trip_digests(docs([]), path).count() == 0


def test_round_trip_of_documents(docs):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.round_trip_digests(docs(["one two", None, ""]), path).orderBy("doc_id").collect()
    assert rows[0].n_tokens == 2 and rows[1].n_tokens == rows[2].n_tokens == 0
    assert rows[1].ids_sha256 == rows[1].decoded_sha256 == rows[2].ids_sha256


def test_counts_equal_the_library():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    with open(path, "rb") as file:
        counter = token_counts.JsonCounter(file.read())
    whole = Tokenizer.from_file(path)
    assert counter.count(_texts()) == [len(whole.encode(text, add_special_tokens=False).ids) for text in _texts()]


def test_cache_is_reused_and_only_misses_are_added(spark, docs):
    path, cache = os.path.join(FOLDER, "byte_bpe_50k.json"), work_location(spark, "cache")
    first = token_counts.count_tokens(docs(["one two", "one two", None]), path, cache)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in first.collect()) == [(0, 7, 2), (1, 7, 2), (2, 0, 0)]
    assert spark.read.parquet(cache).count() == 2
    # A stored count is believed: change one and see it come back.
    spark.read.parquet(cache).selectExpr("content", "n_tokens + 2000 as n_tokens", "tokenizer").write.partitionBy("tokenizer").mode("append").parquet(cache)
    again = token_counts.count_tokens(docs(["one two", "three"]), path, cache).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.over_limit) for r in again] == [(2002, True), (1, False)]
    assert spark.read.parquet(cache).count() == 5


def test_chunks_start_at_blanks_after_other_characters_only():
    """Cuts agree with the split pattern beside white space of every width."""
    text = "é a  b　\n c\x85\td\x1c e 漢   f \x1f\x1f gà h"
    begins = byte_bpe.chunk_starts(np.frombuffer(text.encode(), np.uint8))
    cuts = [len(text.encode()[:at].decode()) for at in np.flatnonzero(begins)]
    pieces = [k for k in range(1, len(text)) if text[k] in " \t\n" and (text[k - 1] in "\x1c\x1f" or not text[k - 1].isspace())]
    assert cuts == pieces
    assert byte_bpe.chunk_starts(np.empty(0, np.uint8)).tolist() == []


def test_texts_of_one_batch_keep_apart():
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        coder = byte_bpe.ByteBpe(file.read())
    texts = ["", "one", " two", "", "é ", " \n", "three é漢", ""]
    together = [(ids.tolist(), starts.tolist()) for ids, starts in coder.encode(texts)]
    assert together == [(ids.tolist(), starts.tolist()) for text in texts for ids, starts in coder.encode([text])]
    assert list(coder.encode([])) == []
    with pytest.raises(KeyError):
        coder.decode(np.array([-1]))
