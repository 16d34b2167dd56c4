"""Document fingerprints: the k smallest hashes of a text's shingles.

A fingerprint is a sorted array of at most ``SIZE`` distinct hashes. Those of
two parts of a text merge into that of the whole, and from any two one can
estimate resemblance, containment and the number of distinct shingles. With
fewer than ``SIZE`` shingles all of these are exact. Everything is DataFrame
functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.columns import let, position, words

#: Hashes in a fingerprint, and words in a shingle.
SIZE = 128
SHINGLE = 5
#: Hashes have 48 bits, so that their sums and products stay exact as doubles.
BITS = 48


def shingle_hashes(text: Column, size: int = SHINGLE, bits: int = 64) -> Column:
    """A hash of ``bits`` bits for each run of ``size`` words, repeats included. A text with
    fewer words has one shingle of them all, one without words has none."""

    def of(ws: Column) -> Column:
        starts = F.greatest(F.size(ws) - (size - 1), F.least(F.size(ws), F.lit(1)))
        # xxhash64 skips nulls, so a short text hashes the words it has.
        following = lambda i: [F.get(ws, i + k) for k in range(1, size)]
        return F.transform(F.slice(ws, F.lit(1), starts), lambda w, i: F.shiftrightunsigned(F.xxhash64(w, *following(i)), 64 - bits))

    return let(words(text), of)


def smallest(hashes: Column, k: int = SIZE) -> Column:
    """The ``k`` smallest distinct hashes, in order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def fingerprint(text: Column, k: int = SIZE) -> Column:
    """The fingerprint of a text; that of a null or blank one is empty."""
    return smallest(shingle_hashes(text, bits=BITS), k)


def merged(a: Column, b: Column, k: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return smallest(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of common shingles among those of either, 0 to 1.
    Two empty fingerprints are alike (1), an empty one and another are not (0)."""

    def share(both: Column) -> Column:
        common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
        return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))

    return let(merged(a, b, k), share)


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * float(1 << BITS) / F.get(a, F.lit(k - 1)))


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the first one's shingles that the second has too."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def merge_by(parts: DataFrame, key: str, column: str, k: int = SIZE) -> DataFrame:
    """One fingerprint per ``key`` from those of its parts. No task gathers more
    than ``k`` hashes of a key from any other task, however many parts it has."""
    hashes = parts.select(F.col(key).alias("key"), F.explode_outer(column).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.col("hash").asc_nulls_last()))
    first = hashes.withColumn("rank", rank).filter(F.col("rank") <= k)
    return first.groupBy("key").agg(F.sort_array(F.collect_list("hash")).alias(column)).withColumnRenamed("key", key)


def as_text(a: Column) -> Column:
    """A fingerprint as decimal numbers with blanks between them."""
    return F.array_join(a, " ")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` (``doc_id`` and ``columns``) with the same columns, as ``next_...``,
    of the document that follows in ascending ``doc_id``; after the last comes
    the first.

    The ids are cut into ranges of about equal row counts, and each range also
    gets the first document of the one after it, so no task orders them all.
    Rows that share an id follow each other in the order of their first column.
    Documents without an id come before all others.
    """
    spark = docs.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx("doc_id", [k / n for k in range(1, n)], 10 * n)
    first, found = docs.agg(F.min("doc_id"), cuts).first()
    bounds = sorted(set(found or []))
    edges = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    part = position(edges, F.col("doc_id"), len(bounds))
    home = lambda part, at, own: F.struct(part.cast("int").alias("part"), at.alias("at"), F.lit(own).alias("own"))
    last = F.lit((1 << 63) - 1)
    homes = F.array(
        home(part, F.col("doc_id").cast("long"), True),
        F.when(F.get(edges, part - 1) == F.col("doc_id"), home(part - 1, F.col("doc_id").cast("long"), False)),
        F.when(F.col("doc_id") == first, home(F.lit(len(bounds)), last, False)),
    )
    rows = docs.select("doc_id", *columns, F.explode(F.filter(homes, lambda h: h.isNotNull())).alias("home"))
    order = Window.partitionBy("home.part").orderBy("home.at", columns[0])
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return rows.select("*", *following).filter(F.col("home.own")).drop("home")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    The edit replaces the last quarter of a text's characters with the first
    ones of the next document, as many or all it has. ``near_edited`` is the
    resemblance of the two fingerprints, ``near_next`` that to the fingerprint
    of the next document. Null texts count as empty; columns other than
    ``doc_id`` and ``text`` are ignored, so none can clash.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    marked = with_next(texts.withColumn("mark", fingerprint(F.col("text"))), ["text", "mark"])
    size = F.length("text")
    moved = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - moved), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), moved))
    rows = marked.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "mark", "next_mark")
    rows = rows.withColumn("edited_mark", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("mark")).alias("fingerprint"),
        as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        resemblance(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        resemblance(F.col("mark"), F.coalesce("next_mark", F.array().cast("array<bigint>"))).alias("near_next"),
        distinct_shingles(F.col("mark")).alias("shingles"),
    )
