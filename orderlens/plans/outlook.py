"""What open orders and the coming months are likely to bring, judged by the past."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import day_gap, month_index, month_start
from orderlens.plans.turning_points import country_months
from orderlens.session import durable
from orderlens.sources import current_headers


def unshipped_shares(orders: DataFrame, as_of) -> list[float]:
    """The share of orders not shipped ``d`` days after they were placed, for d = 0, 1, ...

    A Kaplan-Meier estimate: an order still open counts for as long as it has waited.
    One shipped before it was placed counts as shipped on its day. There is a number
    for each day of the data's time span, which is all that reaches the driver.
    """
    waited = F.greatest(day_gap(F.coalesce(F.col("shipped_date"), as_of), F.col("order_date")), F.lit(0))
    counts = orders.groupBy(waited.alias("days")).agg(F.count(F.lit(1)).alias("ended"), F.count("shipped_date").alias("shipped"))
    by_day = {r["days"]: (r["ended"], r["shipped"]) for r in counts.where(F.col("days").isNotNull()).collect()}
    waiting, stay = sum(ended for ended, _ in by_day.values()), []
    for day in range(max(by_day, default=-1) + 1):
        ended, shipped = by_day.get(day, (0, 0))
        stay.append(1 - shipped / waiting)
        waiting -= ended
    return list(accumulate(stay, lambda a, b: a * b))


def open_order_late_risk(headers: DataFrame) -> DataFrame:
    """The chance of every open order, not yet due, to miss its required date.

    Of past orders that waited as long as this one, it is the share that was not
    shipped within the days that this one has from order to required date.
    """
    orders = durable(current_headers(headers).select("order_id", "order_date", "required_date", "shipped_date"))
    as_of = orders.agg(F.max("order_date")).scalar()
    shares = F.array(*map(F.lit, [1.0, *unshipped_shares(orders, as_of)])).cast("array<double>")
    share_after = lambda days: F.get(shares, F.least(F.greatest(days, F.lit(-1)) + 1, F.size(shares) - 1))
    late = share_after(day_gap("required_date", "order_date")) / F.nullif(share_after(day_gap(as_of, F.col("order_date")) - 1), F.lit(0.0))
    return orders.where(F.col("shipped_date").isNull() & (F.col("required_date") >= as_of)).select(
        "order_id", "required_date", F.least(F.coalesce(late, F.lit(1.0)), F.lit(1.0)).alias("late_probability")
    )


def country_revenue_forecast(headers: DataFrame, details: DataFrame, customers: DataFrame, history: int = 24) -> DataFrame:
    """Net revenue expected from every ship country in each of the next twelve months.

    A country's mean month over the last ``history`` full months, times how far the
    calendar month stood out in earlier years over all countries together: one
    country's months hold too few orders to tell a season from chance.
    """
    monthly = durable(country_months(headers, details, customers))
    current = current_headers(headers).agg(month_index(F.max("order_date"))).scalar()
    past = monthly.where(F.col("month") < current)
    # months are few, so windows and sums over all of them are bounded
    totals = past.groupBy("month").agg(F.sum("net").cast("double").alias("total"))
    around = Window.orderBy("month").rangeBetween(-6, 6)
    stands_out = F.when(F.count(F.lit(1)).over(around) == 13, F.col("total") / F.nullif(F.avg("total").over(around), F.lit(0.0)))
    seasons = totals.withColumn("ratio", stands_out).groupBy((F.col("month") % 12).alias("season")).agg(
        F.coalesce(F.avg("ratio"), F.lit(1.0)).alias("ratio")
    )
    recent = F.when((F.col("month") >= current - history) & (F.col("month") < current), F.col("net"))
    levels = monthly.groupBy("country").agg(F.coalesce(F.sum(recent), F.lit(0)).cast("double").alias("net"))
    coming = levels.withColumn("month", F.explode(F.sequence(current + 1, current + 12)))
    return coming.join(seasons, F.col("month") % 12 == F.col("season"), "left").select(
        "country", F.to_date(month_start("month")).alias("month"),
        (F.col("net") / history * F.coalesce("ratio", F.lit(1.0))).alias("expected_revenue"),
    )
