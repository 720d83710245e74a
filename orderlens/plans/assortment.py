"""Groups of products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.baskets import basket_pair_counts, pairing_tasks
from orderlens.session import durable, shuffled_over


def strongest_partners(details: DataFrame, deviations: float = 4.0) -> DataFrame:
    """(product_id, partner_id, strength): with which other product each goes best.

    The strength of a pair is how far its number of common orders lies above what
    chance would have it, in standard deviations; weaker pairs are no partners. A pair
    has one strength from both sides, and equally strong ones go by their ids.
    """
    by_order = details.select("order_id").repartition(pairing_tasks(details), "order_id")
    orders = by_order.agg(F.count_distinct("order_id")).scalar()
    by_chance = F.col("n_a") * F.col("n_b") / orders
    pairs = (
        basket_pair_counts(details)
        .withColumn("strength", (F.col("n_ab") - by_chance) / F.sqrt(by_chance + 1))
        .where(F.col("strength") > deviations)
    )
    ends = F.explode(F.array(*(
        F.struct(F.col(own).alias("product_id"), F.col(other).alias("partner_id"))
        for own, other in (("product_a", "product_b"), ("product_b", "product_a"))
    )))
    best = F.max_by("partner_id", F.struct("strength", -F.col("product_a"), -F.col("product_b")))
    pair = ["strength", "product_a", "product_b"]
    return pairs.select(*pair, ends.alias("end")).select(*pair, "end.*").groupBy("product_id").agg(
        best.alias("partner_id"), F.max("strength").alias("strength")
    )


def product_groups(details: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Products that belong together, as (product_id, group_id, group_size, partner_id, strength).

    Every product joins its strongest partner. Since both sides of a pair agree on
    its strength, following partners always ends at two products that have each
    other, and the smaller of them names the group. Each round doubles the steps
    that are followed, so long chains need few rounds. Products without a partner are
    in no group.
    """
    with shuffled_over(details.sparkSession, pairing_tasks(details)):
        partners = durable(strongest_partners(details, deviations))
    back = partners.select(F.col("product_id").alias("partner_id"), F.col("partner_id").alias("back"))
    ends = (F.col("back") == F.col("product_id")) & (F.col("product_id") < F.col("partner_id"))
    leads = partners.join(back, "partner_id").select(
        "product_id", F.when(ends, F.col("product_id")).otherwise(F.col("partner_id")).alias("group_id")
    )
    moved = True
    while moved:
        leads = durable(leads)
        further = leads.select(F.col("product_id").alias("group_id"), F.col("group_id").alias("further"))
        followed = leads.join(further, "group_id")
        moved = not followed.where(F.col("group_id") != F.col("further")).isEmpty()
        leads = followed.select("product_id", F.col("further").alias("group_id"))
    size = F.count(F.lit(1)).over(Window.partitionBy("group_id"))
    return leads.withColumn("group_size", size).join(partners, "product_id").select(
        "product_id", "group_id", "group_size", "partner_id", "strength"
    )
