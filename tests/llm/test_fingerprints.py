import hashlib

from pyspark.sql import functions as F

from starling.llm import fingerprints


def _words(begin, end):
    return " ".join(f"w{k}" for k in range(begin, end))


def test_estimates_are_near_the_truth(spark):
    rows = spark.createDataFrame([(_words(0, 1000), _words(200, 1200), _words(0, 500), "a b", "")], "a string, b string, part string, short string, none string")
    prints = rows.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in rows.columns))
    found = prints.select(
        fingerprints.resemblance(F.col("a"), F.col("b")),
        fingerprints.containment(F.col("part"), F.col("a")),
        fingerprints.distinct_shingles(F.col("a")),
        fingerprints.distinct_shingles(F.col("short")),
        fingerprints.resemblance(F.col("none"), F.col("none")),
        fingerprints.resemblance(F.col("none"), F.col("short")),
    ).first()
    assert abs(found[0] - 796 / 1196) < 0.15 and found[1] > 0.8 and abs(found[2] - 996) < 300
    assert found[3:] == (1.0, 1.0, 0.0)


def test_parts_merge_into_the_whole(spark):
    text = [f"w{k}" for k in range(700)]
    parts = [(1, " ".join(text[k : k + 104])) for k in range(0, 700, 100)] + [(2, "")]
    rows = spark.createDataFrame(parts, "id int, text string").withColumn("mark", fingerprints.fingerprint(F.col("text")))
    merged = {r.id: r.mark for r in fingerprints.merge_by(rows, "id", "mark").collect()}
    whole = spark.createDataFrame([(" ".join(text),)], "text string").select(fingerprints.fingerprint(F.col("text"))).first()[0]
    assert merged == {1: whole, 2: []}


def test_edits_take_the_start_of_the_next_document(docs):
    texts = [_words(0, 50), None, "äöü" * 9, _words(0, 50), "", "x"] + [f"{k} " * (k + 1) for k in range(40)]
    rows = fingerprints.compare_with_edits(docs(texts)).orderBy("doc_id").collect()
    plain = [text or "" for text in texts]
    for k, row in enumerate(rows):
        moved = len(plain[k]) // 4
        edited = plain[k][: len(plain[k]) - moved] + plain[(k + 1) % len(plain)][:moved]
        assert row.n_chars == len(plain[k]) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0].fingerprint == rows[3].fingerprint and 0 < rows[0].near_edited <= 1
