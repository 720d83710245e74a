"""When the revenue of a country moved to a new lasting level."""

from __future__ import annotations

from fractions import Fraction
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_index, month_start
from orderlens.plans.conformance import conform_countries
from orderlens.sources import current_headers, order_totals

#: Months that a level lasts at least.
LEAST_MONTHS = 6
#: How much a new level has to explain, in variances of neighbouring months times ln(n).
PENALTY = 3


def country_months(headers: DataFrame, details: DataFrame, customers: DataFrame) -> DataFrame:
    """(country, month, net) over all orders with lines, ``month`` as a month index.

    Orders are added up by the spelling of their country first, so countries are
    conformed on a few rows. Orders without a ship country are left out.
    """
    spelled = (
        current_headers(headers).where(F.col("ship_country").isNotNull()).join(order_totals(details), "order_id")
        .groupBy(F.col("ship_country").alias("raw_country"), month_index("order_date").alias("month"))
        .agg(F.sum("order_amount").alias("net"))
    )
    names = conform_countries(customers, headers).select("raw_country", F.col("canonical_country").alias("country"))
    return spelled.join(names, "raw_country").groupBy("country", "month").agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(38,8)").alias("net")
    )


def level_periods(values: list, least: int = LEAST_MONTHS, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """(start, length) of the periods into which ``values`` split at the least cost.

    A split costs the squared differences from each period's mean and a penalty for
    each period. The best split up to a month is one period added to the best split
    before it, so all splits are weighed without being tried. Sums are exact: the
    result does not depend on the unit of the values, and ties are real. They go to
    fewer periods, then to the earlier first differing start.
    """
    exact, n = [Fraction(v) for v in values], len(values)
    if n < 2 * least:
        return [(0, n)]
    steps = sum((b - a) ** 2 for a, b in zip(exact, exact[1:]))
    each = steps / (2 * (n - 1)) * Fraction(penalty * log(n))
    sums, squares = [Fraction(0)], [Fraction(0)]
    for v in exact:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    best: dict[int, tuple] = {0: (Fraction(0), 0, ())}
    for end in range(least, n + 1):
        best[end] = min(
            (cost + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + each, count + 1, (*starts, start))
            for start, (cost, count, starts) in best.items() if end - start >= least
        )
    starts = best[n][2]
    return [(a, b - a) for a, b in zip(starts, (*starts[1:], n))]


def revenue_level_shifts(headers: DataFrame, details: DataFrame, customers: DataFrame) -> DataFrame:
    """The periods between lasting changes in each ship country's monthly revenue.

    Months run from the first order's to the last full one, and months without
    revenue count as 0. A country is a series of as many numbers as there are months,
    whatever the number of its orders.
    """
    bounds = current_headers(headers).agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    first, last = bounds.select(month_index("first"), month_index("last") - 1).first()

    def periods(country: pd.DataFrame) -> pd.DataFrame:
        net = dict(zip(country["month"], country["net"]))
        values = [net.get(month, 0) for month in range(first, last + 1)]
        rows = [
            (country["country"].iloc[0], first + start, months, float(sum(map(Fraction, values[start:start + months])) / months))
            for start, months in level_periods(values)
        ]
        return pd.DataFrame(rows, columns=["country", "start", "months", "avg_monthly_revenue"])

    series = country_months(headers, details, customers).where(F.col("month") <= F.lit(last))
    return series.groupBy("country").applyInPandas(
        periods, "country string, start int, months int, avg_monthly_revenue double"
    ).select("country", F.to_date(month_start("start")).alias("period_start"), "months", "avg_monthly_revenue")
