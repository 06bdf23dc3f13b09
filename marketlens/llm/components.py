"""Connected components of a link table, by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` of every node in ``links`` (columns ``a, b``): the smallest id it can reach.

    Each step takes the smallest label among a node's neighbours and then that
    label's own label, so long chains shrink by more than half a step. Labels
    stay distributed; the driver only sees how many changed.
    """
    spark = links.sparkSession
    both = stored(spark, links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(spark, both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        hooked = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        roots = labels.select(F.col("id").alias("new"), F.col("component").alias("root"))
        stepped = stored(spark, hooked.join(roots, "new", "left").select(
            "id", "old", F.least("new", F.coalesce("root", "new")).alias("component")), "labels")
        labels = stepped.select("id", "component")
        if stepped.where("old <> component").isEmpty():
            return labels
