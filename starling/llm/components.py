"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import kept_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for
    every node in ``links`` (columns ``a`` and ``b``).

    Each round a node takes the smallest component among its neighbours, then
    that component's own one, so even long chains settle in few rounds. Rounds
    are written to the shared folder; nothing is gathered on the driver.
    """
    both = links.select("a", "b").unionAll(links.select("b", "a")).toDF("node", "other").distinct()
    both = kept_table(both, "links")
    found = kept_table(both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("component")), "round")
    while True:
        near = both.join(found.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        stepped = found.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        jumped = stepped.join(found.toDF("next", "beyond"), "next")
        after = kept_table(
            jumped.select("node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") < F.col("component")).alias("changed")),
            "round",
        )
        found = after.select("node", "component")
        if after.filter("changed").isEmpty():
            return found
