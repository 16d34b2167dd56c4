"""Byte-level BPE encoding and decoding of whole documents.

The ``tokenizers`` library encodes over Arrow batches. Byte-level BPE writes
every byte as one printable character, so ids, character offsets and bytes are
tied together by the byte table: encoding maps token ends from bytes back to
characters, and decoding reverses the table and joins bytes before it reads
them as UTF-8, which restores characters that were split over tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from starling.llm.columns import in_parts
from starling.session import ship_package

#: The pattern that cuts a text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of distinct chunks that a worker remembers before it starts anew.
REMEMBERED = 5_000_000
#: New chunks that are encoded as one text.
TOGETHER = 2048
#: Token ids that are decoded at once.
DECODED = 1 << 20
_BLANKS = "\t\n\v\f\r "
#: White space beyond ASCII, each character's UTF-8 bytes as one number.
_WIDE = [int.from_bytes(c.encode(), "big") for c in map(chr, range(0x80, 0x3001)) if c.isspace()]

_ENCODED = StructType([StructField("ids", ArrayType(IntegerType())), StructField("starts", ArrayType(IntegerType()))])


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where Latin-1
    prints it, else the next free character from code point 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(others)) for b in range(256)]


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 ``data`` are an ASCII blank after a character that is no white space.

    No piece of the split pattern spans such a place, so each chunk that starts there
    (a word with the white space before it) has the same tokens alone as in its text.
    """
    blank = np.isin(np.arange(256), list(_BLANKS.encode()))[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = blank[1:] & ~blank[:-1]
    at = np.flatnonzero(begins[1:] & (data[:-1] >= 0x80)) + 1
    before = data[at - 2].astype(np.int64) << 8 | data[at - 1]
    wide = np.isin(before, _WIDE) | np.isin(data[at - 3].astype(np.int64) << 16 | before, _WIDE)
    begins[at[wide]] = False
    return begins


def runs(data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``data``, one after the other: each starts at its ``first`` and has its size."""
    return data[np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ids in a ``.tiktoken`` file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Decoder:
    """Turns token ids back into bytes: reading the byte table in reverse gives the
    bytes of each token's printable characters, once, and those of the ids are joined."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        table = byte_characters()
        self.written = {rank: "".join(table[b] for b in token) for token, rank in ranks.items()}
        byte_of = {character: b for b, character in enumerate(table)}
        self.bytes_of = {rank: bytes(map(byte_of.__getitem__, token)) for rank, token in self.written.items()}
        self.widths = np.zeros(max(self.bytes_of, default=-1) + 1, np.int64)
        for rank, token in self.bytes_of.items():
            self.widths[rank] = len(token)
        self.bytes = np.frombuffer(b"".join(self.bytes_of[rank] for rank in sorted(self.bytes_of)), np.uint8)
        self.first = np.cumsum(self.widths) - self.widths  # of each token's bytes

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; a character may span several ids."""
        if len(ids) and (ids.min() < 0 or not self.widths[ids].all()):
            raise KeyError("no token has one of these ids")
        parts = (ids[at : at + DECODED] for at in range(0, len(ids), DECODED))
        return b"".join(runs(self.bytes, self.first[part], self.widths[part]).tobytes() for part in parts)


class ByteBpe(Decoder):
    """Encodes and decodes with the ranks of a ``.tiktoken`` file's content."""

    def __init__(self, content: bytes, split: str = SPLIT) -> None:
        ranks = read_ranks(content)
        super().__init__(ranks)
        written = {token: self.written[rank] for token, rank in ranks.items()}
        # Any two tokens that join to a third may merge, in the order of the third's rank.
        merges = []
        for token in sorted(ranks, key=ranks.get):
            cuts = [(token[:k], token[k:]) for k in range(1, len(token))]
            pairs = [cut for cut in cuts if cut[0] in ranks and cut[1] in ranks]
            merges += sorted(pairs, key=lambda cut: (ranks[cut[0]], ranks[cut[1]]))
        self.tokenizer = Tokenizer(
            models.BPE(
                vocab={written[token]: rank for token, rank in ranks.items()},
                merges=[(written[left], written[right]) for left, right in merges],
                ignore_merges=True,
            )
        )
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(split), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self._forget()

    def _forget(self) -> None:
        """Known chunks by number, the tokens that each has, and all their ids."""
        self.known: dict[str, int] = {}
        self.characters = 0
        self.sizes = self.ids = np.empty(0, np.int32)

    def _learn(self, fresh: list[str]) -> None:
        """Remember the ids of new chunks.

        Chunks that go from a blank to other characters stay apart when they
        follow each other, so many are encoded as one text. The bytes of its
        tokens tell where each chunk ends.
        """
        joined, alone = [], []
        for chunk in fresh:
            (joined if chunk[0] in _BLANKS and not chunk[-1].isspace() else alone).append(chunk)
        texts = ["".join(joined[at : at + TOGETHER]) for at in range(0, len(joined), TOGETHER)] + alone
        ids = np.concatenate([np.array(found.ids, np.int32) for found in self.tokenizer.encode_batch_fast(texts)])
        new = joined + alone
        ends = np.cumsum([len(chunk.encode()) for chunk in new])
        tokens = np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.characters += sum(map(len, new))
        self.sizes = np.concatenate([self.sizes, np.diff(tokens, prepend=0).astype(np.int32)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Of each text the token ids, and the character that each token starts in."""
        written = [text.encode() for text in texts]
        ends = np.cumsum([0, *map(len, written)])  # of the texts, in bytes
        content = b"".join(written)
        data = np.frombuffer(content, np.uint8)
        begins = np.append(chunk_starts(data), True)
        begins[ends] = True
        cuts = np.flatnonzero(begins)
        # Most chunks repeat within these texts, so only the different ones are looked up.
        chunks = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(content))
        chunks = chunks.dictionary_encode()
        different, number = chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), chunks.indices.to_numpy()
        if self.characters > REMEMBERED:
            self._forget()
        if fresh := [chunk for chunk in different if chunk not in self.known]:
            self._learn(fresh)
        known = np.fromiter(map(self.known.__getitem__, different), np.int64, len(different))
        sizes = self.sizes[known][number]
        ids = runs(self.ids, (np.cumsum(self.sizes) - self.sizes)[known][number], sizes)
        widths = self.widths[ids]
        character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - 1  # of each byte
        starts = character[np.cumsum(widths) - widths]
        bounds = np.append(0, np.cumsum(sizes))[np.searchsorted(cuts, ends)]  # of the texts, in tokens
        passed = 0
        for text, low, high in zip(texts, bounds, bounds[1:]):
            yield ids[low:high], starts[low:high] - np.int32(passed)
            passed += len(text)


@lru_cache(maxsize=2)
def _loaded(content: bytes, split: str) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    return ByteBpe(content, split)


def encoded(text: Column, ranks: str, split: str = SPLIT, with_bytes: bool = False) -> Column:
    """A struct of the token ids of ``text`` and the character each starts in; with
    ``with_bytes`` also of the bytes that the ids decode to.

    ``ranks`` is the path of a ``.tiktoken`` file that the driver can read; its
    content travels with the job. A null text counts as empty and has no tokens.
    """
    with open(ranks, "rb") as file:
        content = file.read()
    fields = StructType([*_ENCODED, StructField("decoded", BinaryType())]) if with_bytes else _ENCODED

    @F.pandas_udf(fields)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _loaded(content, split)
        for texts in batches:
            for part in in_parts(texts):
                found = coder.encode(part)
                if with_bytes:
                    found = ((ids, starts, coder.decode(ids)) for ids, starts in found)
                yield pd.DataFrame(list(found), columns=fields.names)

    ship_package(SparkSession.active())
    return encode.asNondeterministic()(text)


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that an array of token ids stands for; null for a null array.

    Ids that end inside a character give its first bytes, and joining them with
    the bytes of the next ids completes it. Needs no tokenizer.
    """
    with open(ranks, "rb") as file:
        content = file.read()

    @F.pandas_udf(BinaryType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(read_ranks(content))
        for rows in batches:
            yield pd.Series([None if row is None else decoder.decode(row) for row in rows], dtype=object)

    ship_package(SparkSession.active())
    return decode(ids)


def encode_documents(docs: DataFrame, ranks: str, with_bytes: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` and ``starts`` of every row of ``docs``, and ``decoded``
    with ``with_bytes``. An empty table gives an empty one.

    Other columns are ignored, so none can clash; repeated rows stay repeated.
    """
    return docs.select("doc_id", encoded(F.col("text"), ranks, with_bytes=with_bytes).alias("t")).select("doc_id", "t.*")


def round_trip_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both.

    ``ids_sha256`` digests the decimal ids joined by commas, ``decoded_sha256``
    the decoded bytes, which equal those of the text. Empty and null texts have
    no tokens and the digests of nothing.
    """
    tokens = encode_documents(docs, ranks, with_bytes=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.get("starts", F.size("ids") - 1).alias("last_start"),
    )
