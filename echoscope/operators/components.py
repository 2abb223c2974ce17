"""Connected components of any graph, in a number of rounds that grows with its logarithm.

Each round contracts the graph: every node joins the neighbour (or itself) that is first in an
order drawn anew for the round, and the links between what remains go on to the next. On average
a fixed share of the nodes disappears each time, on long paths and on stars alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoscope.session import fresh_folder


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a new folder of the shared checkpoint folder and read them back.

    This cuts the lineage and survives the loss of executors.
    """
    spark: SparkSession = rows.sparkSession
    folder = fresh_folder(spark, label)
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose first two columns are its ends.

    ``component`` is the smallest node reachable. Links count in both directions; repeated links,
    links to oneself and null ends are allowed, and the latter are left out. A node that only has
    links to itself is its own component.
    """
    a, b = links.columns[:2]
    links = stored(
        links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null"),
        "component-links",
    )
    labels, turn = None, 0
    while turn == 0 or not links.isEmpty():
        order = F.xxhash64(F.lit(turn), F.col("b"))
        both = links.union(links.select("b", "a")).toDF("a", "b")
        first = both.groupBy("a").agg(F.min(F.struct(order.alias("at"), F.col("b").alias("b"))).alias("first"))
        own = F.struct(F.xxhash64(F.lit(turn), F.col("a")).alias("at"), F.col("a").alias("b"))
        joined = stored(
            first.select(F.col("a").alias("node"), F.least(F.col("first"), own)["b"].alias("target")),
            "component-targets",
        )
        ends = links.join(joined.toDF("a", "new_a"), "a").join(joined.toDF("b", "new_b"), "b")
        links = stored(
            ends.where("new_a != new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            "component-links",
        )
        if labels is None:
            labels = joined
        else:
            labels = stored(
                labels.join(joined.toDF("target", "next"), "target", "left")
                .select("node", F.coalesce("next", "target").alias("target")),
                "component-labels",
            )
        turn += 1
    smallest = stored(labels.groupBy("target").agg(F.min("node").alias("component")), "components")
    return labels.join(smallest, "target").select("node", "component")
