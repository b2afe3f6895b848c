"""Connected components of a link table, computed as Spark joins.

Each round every node takes the smallest label among its neighbours and then
the label of its label, which halves long chains; labels are stored in the
shared checkpoint folder after each round.  No links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import materialize, scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a, b) with the smallest node it is connected to.

    Returns ``node``, ``component``; nodes without links have no row.
    """
    spark = links.sparkSession
    arcs = materialize(
        links.select("a", "b").union(links.select("b", "a")).distinct(), scratch_path(spark, "component-arcs")
    )
    labels = materialize(
        arcs.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")),
        scratch_path(spark, "component-labels"),
    )
    while True:
        near = (
            arcs.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, "node").select("node", F.least("component", "near").alias("hook"), "component")
        jump = labels.select(F.col("node").alias("hook"), F.col("component").alias("beyond"))
        moved = materialize(
            hooked.join(jump, "hook").select(
                "node", F.least("hook", "beyond").alias("component"), F.col("component").alias("before")
            ),
            scratch_path(spark, "component-labels"),
        )
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
