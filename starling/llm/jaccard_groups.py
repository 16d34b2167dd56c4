"""Near-duplicate documents by a token-group matrix.

Documents are sets of five-word shingles, and two are linked when their Jaccard
similarity is 0.8 or more. Similar documents are put into groups, and a matrix
records which groups hold which shingles. A document looks up its rarer shingles
there, and a group is opened for it only if it holds enough of them and the
group's union of shingles covers enough of the document. Inside opened groups
similarities are exact.

The matrix holds the ``SAMPLE`` shingles of each document with the smallest
hashes. If a document has ``n`` shingles, those of it and a similar one together
hold at most ``n / 4`` that are not common, so of its sampled ones all but that
many are sampled in the other too. For long documents that says nothing, but less
than ``NEEDED`` are common in fewer than one of 10 ** 11 pairs at the threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import kept_table
from starling.llm.components import components
from starling.llm.fingerprints import shingle_hashes
from starling.session import ship_package

#: Linked documents share at least this percentage of their joint shingles.
PERCENT = 80
SAMPLE, NEEDED = 128, 69
#: Shingles that a document must find in a group before it is opened.
HITS = 8
#: Groupings by different smallest hashes, which connect large families of copies.
HOMES = 4
#: Documents in a group, and documents compared with a group in one task.
GROUP, ASKING = 256, 4096

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shingle_set(text: Column) -> Column:
    """The sorted distinct shingle hashes of a text, with A-Z in lower case."""
    return F.sort_array(F.array_distinct(shingle_hashes(F.translate(text, _UPPER, _UPPER.lower()))))


class OpenGroup:
    """The shingle sets of a group's documents, to be compared exactly."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)), np.int64)
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], owners[order]

    def alike(self, own: np.ndarray) -> np.ndarray:
        """Positions of the members that are linked with the set ``own``."""
        begins, ends = np.searchsorted(self.shingles, own, "left"), np.searchsorted(self.shingles, own, "right")
        held = ends - begins
        if 100 * np.count_nonzero(held) < PERCENT * own.size:  # the union covers too little
            return np.empty(0, np.int64)
        at = np.repeat(begins - (np.cumsum(held) - held), held) + np.arange(held.sum())
        common = np.bincount(self.owners[at], minlength=self.sizes.size)
        return np.flatnonzero(100 * common >= PERCENT * (own.size + self.sizes - common))


def link_members(members: pd.DataFrame) -> pd.DataFrame:
    """The clusters of linked documents in one group: each member (``a``) with
    the first one of its cluster (``b``), which leads it."""
    ids, sets = members["node"].to_numpy(), list(members["shingles"])
    group, cluster = OpenGroup(sets), np.arange(len(sets))
    for own in sets:
        met = np.unique(cluster[group.alike(own)])
        cluster[np.isin(cluster, met)] = met[0]
    return pd.DataFrame({"a": ids, "b": ids[cluster]})


def link_asking(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
    """Links from asking documents into a group, one to each component in it."""
    links = []
    if len(members) and len(asking):
        group, ids, known = OpenGroup(list(members["shingles"])), members["node"].to_numpy(), members["component"].to_numpy()
        for node, own in zip(asking["node"], asking["shingles"]):
            met = group.alike(own)
            links += [(node, ids[k]) for k in met[np.unique(known[met], return_index=True)[1]]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included. A null text, and one without words, has no shingles and no links; a
    text with fewer than five words is one shingle. Equal sets count as linked
    whatever their number and are compared once. Rows without an id only get
    their size. Other columns are ignored, so none can clash.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", shingle_set(F.col("text")).alias("shingles"))
    key = [F.xxhash64("shingles").alias("key"), F.xxhash64(F.lit(1), "shingles").alias("key2")]
    rows = kept_table(
        texts.select("doc_id", *key, F.size("shingles").cast("long").alias("n_shingles"), F.slice("shingles", 1, SAMPLE).alias("sample")), "sets"
    )
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    sets = rows.filter(~alone).groupBy("key", "key2").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("sample").alias("sample"))
    sets = kept_table(sets, "distinct")

    found = components(_links(docs, sets))
    classes = sets.select("key", "key2", "node").join(found, "node", "left").select("key", "key2", F.coalesce("component", "node").alias("component"))
    linked = rows.filter(~alone).select("doc_id", "key", "key2", "n_shingles").join(classes, ["key", "key2"])
    return linked.select("doc_id", "n_shingles", F.col("component").alias("component_id")).unionAll(
        rows.filter(alone).select("doc_id", "n_shingles", "doc_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have the smallest ``doc_id`` of their component,
    with all their columns. Rows that share an id stay or go together, and those
    without an id stay."""
    found = link_documents(docs)
    first = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")


def _links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar documents of ``sets``."""
    tokens = sets.select("node", "n", F.explode("sample").alias("token"))
    held = tokens.groupBy("token").agg(F.count("*").alias("holders")).filter("holders > 1")
    shared = (
        tokens.join(held, "token")
        .groupBy("node", "n")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("shared"))
    )
    # Of the sampled shingles, similar documents share at least ``needed``. So of
    # the ``ask`` rarest ones they share ``hits``, and common passages need not be
    # looked up. Shingles that no other document has count among the others.
    needed = F.least(F.ceil(F.col("n") * PERCENT / 100), F.greatest(F.lit(NEEDED), SAMPLE - F.floor(F.col("n") / 4)))
    hits = F.least(F.lit(HITS), needed).cast("int")
    ask = (F.size("shared") - needed + hits).cast("int")
    likely = shared.filter(F.size("shared") >= needed).select(
        "node",
        F.transform("shared", lambda s: s["token"]).alias("tokens"),
        F.transform(F.slice("shared", F.lit(1), ask), lambda s: s["token"]).alias("ask"),
        hits.alias("hits"),
        F.array(*[F.array_min(F.transform("shared", lambda s: F.xxhash64(F.lit(k), s["token"]))) for k in range(HOMES)]).alias("homes"),
    )
    likely = kept_table(likely, "likely")

    # Groups: documents with the same smallest hash of a shared shingle, split by size.
    homes = likely.select("node", F.posexplode("homes").alias("k", "home"))
    counts = homes.groupBy("k", "home").agg(F.count("*").alias("members"))
    part = F.pmod(F.xxhash64("node", "home"), F.ceil(F.col("members") / GROUP))
    groups = kept_table(homes.join(counts, ["k", "home"]).select("node", "k", "members", F.xxhash64("k", "home", part).alias("group")), "groups")

    # A text is read again only for documents that may have a similar one.
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(likely.select("node"), "node")
    full = kept_table(texts.select("node", shingle_set(F.col("text")).alias("shingles")).filter(F.size("shingles") > 0), "shingles")

    # A large family of copies fills many groups. Several groupings connect most of
    # it, so that its documents need only ask for groups outside their component.
    links = groups.filter("members > 1").join(full, "node").groupBy("group").applyInPandas(link_members, "a long, b long").filter("a != b")
    links = kept_table(links.distinct(), "inside")
    known = likely.join(components(links), "node", "left").join(groups.filter("k = 0").select("node", "group"), "node")
    # A team has no links left to find inside it: it is a component or, for
    # documents without any link yet, a group that has been compared.
    known = known.withColumn("team", F.coalesce("component", "group")).withColumn("component", F.coalesce("component", "node"))
    sizes = known.groupBy("team").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    return links.unionAll(_ask_groups(known.drop("group").join(sizes, "team"), full))


def _ask_groups(known: DataFrame, full: DataFrame) -> DataFrame:
    """Links between documents of different teams. A group that is asked holds
    up to about ``GROUP`` documents of one team."""
    placed = known.withColumn("group", F.xxhash64("team", F.pmod(F.xxhash64("node"), "parts")))
    placed = kept_table(placed.select("node", "component", "team", "group", "tokens", "ask", "hits"), "placed")
    entry = F.struct("team", "group")
    matrix = placed.select(F.explode("tokens").alias("token"), entry.alias("entry")).groupBy("token").agg(F.collect_set("entry").alias("entries"))
    # Documents of one group ask together, each shingle once, so that a family of
    # copies does not look up the same shingles for every copy.
    asks = placed.select("team", F.col("group").alias("from"), "hits", F.explode("ask").alias("token")).distinct().join(matrix, "token")
    # Each pair of teams is compared from one side.
    others = F.filter("entries", lambda e: e["team"] < F.col("team"))
    met = asks.select("from", "hits", "token", F.explode(others["group"]).alias("group")).groupBy("from", "hits", "group")
    met = met.agg(F.collect_list("token").alias("held")).filter(F.size("held") >= F.col("hits"))
    # Of the groups that they find together, each opens those that hold enough of its own.
    asked = placed.select("node", F.col("group").alias("from"), "hits", "ask").join(met, ["from", "hits"])
    asked = kept_table(asked.filter(F.size(F.array_intersect("ask", "held")) >= F.col("hits")).select("node", "group"), "asked")

    parts = asked.groupBy("group").agg(F.ceil(F.count("*") / ASKING).alias("parts"))
    sets = full.select("node", "shingles")
    members = placed.select("node", "group", "component").join(parts, "group").join(sets, "node")
    members = members.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    asking = asked.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("node"), "parts")).join(sets, "node")
    fields = ["group", "part", "node", "shingles"]
    left = members.select(*fields, "component").toDF(*fields, "component").groupBy("group", "part")
    right = asking.select(*fields).toDF(*fields).groupBy("group", "part")
    return left.cogroup(right).applyInPandas(link_asking, "a long, b long")
