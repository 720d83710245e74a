"""Places of rows within their group, however large a group is."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def placed_within(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Every row with its ``place`` in its group, from 0, and the group's size ``of``.

    The rows are cut into ranges of neighbours, so a group that holds a third of
    them spans many tasks. Only the first and the last group of a range can go on
    in another one; their counts, at most two for each range, are added up on the
    driver. ``group`` must not be null; rows that tie in ``order`` take places in
    no stated order, so end it with a column that tells them apart.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(ranges, F.col(group), *order).withColumn("range", F.spark_partition_id())
    ranged = stored(ranged, "ranges")
    count = F.struct(F.col(group), F.col("count"))
    borders = (
        ranged.groupBy("range", group).count()
        .groupBy("range").agg(F.min(count).alias("first"), F.max(count).alias("last"))
        .orderBy("range").collect()
    )
    totals, before = Counter(), {}
    for row in borders:
        for name, size in dict([row["first"], row["last"]]).items():
            before[row["range"], name] = totals[name]
            totals[name] += size
    carried = [(at, name, earlier, totals[name]) for (at, name), earlier in before.items()]
    kind = rows.schema[group].dataType.simpleString()
    known = spark.createDataFrame(carried, f"range int, `{group}` {kind}, earlier long, total long")
    own = Window.partitionBy("range", group)
    return (
        ranged.join(F.broadcast(known), ["range", group], "left")
        .withColumn("place", F.row_number().over(own.orderBy(*order)) - 1 + F.coalesce("earlier", F.lit(0)))
        .withColumn("of", F.coalesce("total", F.count(F.lit(1)).over(own)))
        .drop("range", "earlier", "total")
    )
