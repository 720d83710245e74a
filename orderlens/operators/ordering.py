"""Exact global ordering without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` sends every row to one task.
Ranks over products, tiles over customers, running shares and exact quantiles
over orders would all do that. The helpers here keep the same exact results
distributed:

1. Materialise the input once in the shared checkpoint folder: choosing range
   boundaries samples the rows and the shuffle reads them again, so an
   unmaterialised input (typically an aggregate over the whole line table)
   would be computed twice.
2. Range-partition the rows on the sort keys into ``buckets`` ordered ranges
   (Spark samples the keys to pick the boundaries) and tag each row with its
   range. The tagged rows are checkpointed, so every later branch sees the same
   assignment even if the sample would differ on recomputation or an executor is
   lost.
3. Count (and sum) each range: one small row per range, at most ``buckets``
   rows, which is the only thing brought to the driver.
4. Within each range, a window partitioned by the range gives local positions
   and running sums; the prefix totals of the earlier ranges are added as
   literals.

Sort keys should be unique (add an id as the last key) so heavy ties spread
over several ranges; ranks, whose ties must stay together, are computed over
distinct values with their multiplicities.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import durable


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Positioned:
    """Rows with their global position, plus the total row count."""

    frame: DataFrame
    total: int
    sum_totals: dict


def _prefix(values: list) -> list:
    """Exclusive prefix sums that skip None; None while nothing contributed."""
    out, acc = [], None
    for v in values:
        out.append(acc)
        if v is not None:
            acc = v if acc is None else acc + v
    return out


def _literal_lookup(values: list, index: Column, dtype: str) -> Column:
    """``values[index]`` for a small literal list; None entries stay NULL."""
    if not values:
        return F.lit(None).cast(dtype)
    return F.element_at(
        F.array(*[F.lit(v).cast(dtype) for v in values]), index + F.lit(1)
    )


def _null_safe_add(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def _ranged(df: DataFrame, order_by: list[Column], n_buckets: int, materialise: bool = True) -> DataFrame:
    """``df`` materialised, then range-partitioned on ``order_by`` and tagged ``_range``.

    ``materialise=False`` skips the first write for inputs that are already
    cheap to recompute, such as rows just read back from a checkpoint.
    """
    source = durable(df) if materialise else df
    return durable(
        source.repartitionByRange(n_buckets, *order_by).withColumn("_range", F.spark_partition_id())
    )


def global_positions(
    df: DataFrame,
    order_by: list[Column],
    *,
    position: str = "position",
    running_sums: dict[str, str] | None = None,
    buckets: int | None = None,
    materialise: bool = True,
) -> Positioned:
    """Add a 1-based ``position`` under ``order_by`` and inclusive running sums.

    ``running_sums`` maps an output column to the column it accumulates; the
    running sum skips NULLs and is NULL while every value so far is NULL.
    """
    running_sums = running_sums or {}
    n_buckets = _bucket_count(df, buckets)
    ranged = _ranged(df, order_by, n_buckets, materialise)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(src).alias(f"_sum_{i}") for i, src in enumerate(running_sums.values())
    ]
    per_range = {r["_range"]: r for r in ranged.groupBy("_range").agg(*aggs).collect()}
    counts = [per_range[b]["_rows"] if b in per_range else 0 for b in range(n_buckets)]
    count_offsets = _prefix(counts)
    total = sum(counts)

    local = Window.partitionBy("_range").orderBy(*order_by)
    frame = ranged.withColumn(
        position,
        F.coalesce(_literal_lookup(count_offsets, F.col("_range"), "bigint"), F.lit(0))
        + F.row_number().over(local),
    )
    sum_totals = {}
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for i, (name, src) in enumerate(running_sums.items()):
        sums = [per_range[b][f"_sum_{i}"] if b in per_range else None for b in range(n_buckets)]
        dtype = ranged.schema[src].dataType.simpleString()
        offsets = _prefix(sums)
        sum_totals[name] = _prefix(sums + [None])[-1]
        frame = frame.withColumn(
            name,
            _null_safe_add(
                _literal_lookup(offsets, F.col("_range"), dtype),
                F.sum(src).over(upto),
            ).cast(dtype),
        )
    return Positioned(frame.drop("_range"), total, sum_totals)


def value_ranks(
    df: DataFrame,
    value: str,
    *,
    descending: bool = True,
    rank: str = "rank",
    dense_rank: str = "dense_rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add SQL ``rank`` and ``dense_rank`` of ``value`` over all rows; NULLs last.

    rank = 1 + rows with a strictly better value; dense_rank = 1 + distinct
    better values. Computed over the distinct values and their multiplicities,
    then joined back, so a value shared by many rows is one row while ordering.
    """
    key = F.col(value)
    order = key.desc_nulls_last() if descending else key.asc_nulls_last()
    ties = df.groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = global_positions(
        ties, [order], position="_dense", running_sums={"_upto": "_ties"}, buckets=buckets
    ).frame.select(
        F.col(value).alias("_ranked_value"),
        (F.col("_upto") - F.col("_ties") + 1).cast("int").alias(rank),
        F.col("_dense").cast("int").alias(dense_rank),
    )
    return df.join(ranked, df[value].eqNullSafe(ranked["_ranked_value"])).drop(
        "_ranked_value"
    )


def tile_of(position: Column, total: int, tiles: int) -> Column:
    """SQL ``ntile(tiles)`` of a 1-based position among ``total`` rows.

    The first ``total mod tiles`` tiles hold one row more than the others.
    """
    q, r = divmod(total, tiles)
    if q == 0:
        return position.cast("int")
    big = r * (q + 1)
    return (
        F.when(position <= big, F.ceil(position / F.lit(q + 1)))
        .otherwise(F.lit(r) + F.ceil((position - F.lit(big)) / F.lit(q)))
        .cast("int")
    )


def with_tiles(
    df: DataFrame,
    order_by: list[Column],
    tile: str,
    tiles: int = 4,
    buckets: int | None = None,
    materialise: bool = True,
) -> DataFrame:
    """Add ``ntile(tiles)`` over ``order_by`` (keys should be unique)."""
    placed = global_positions(
        df, order_by, position="_tile_pos", buckets=buckets, materialise=materialise
    )
    return placed.frame.withColumn(tile, tile_of(F.col("_tile_pos"), placed.total, tiles)).drop(
        "_tile_pos"
    )


def order_statistics(
    df: DataFrame, value: str, ranks, buckets: int | None = None
) -> tuple[int, dict[int, object]]:
    """Values at 1-based ranks among the non-null ``value`` sorted ascending.

    ``ranks`` is a list of ranks, or a function from the non-null count ``n`` to
    that list (for quantiles, whose positions depend on ``n``); ``n`` comes from
    the per-range counts, so the rows are not counted in a separate pass.
    Returns ``(n, {rank: value})``. Only the ranges holding a requested rank are
    sorted. Ties are spread by a hash of the row so one frequent value does not
    land in a single range.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    vals = df.where(F.col(value).isNotNull()).select(value, spread.alias("_spread"))
    n_buckets = _bucket_count(df, buckets)
    ranged = _ranged(vals, [F.col(value), F.col("_spread")], n_buckets)
    counts = {
        r["_range"]: r["_rows"]
        for r in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).collect()
    }
    n = sum(counts.values())
    wanted = sorted(set(ranks(n) if callable(ranks) else ranks))
    offsets, acc = {}, 0
    for b in range(n_buckets):
        offsets[b] = acc
        acc += counts.get(b, 0)
    targets = {}
    for k in wanted:
        for b in range(n_buckets):
            if offsets[b] < k <= offsets[b] + counts.get(b, 0):
                targets[k] = (b, k - offsets[b])
                break
    if not targets:
        return n, {}
    needed_ranges = sorted({b for b, _ in targets.values()})
    local = Window.partitionBy("_range").orderBy(F.col(value), F.col("_spread"))
    picks = (
        ranged.where(F.col("_range").isin(needed_ranges))
        .withColumn("_local", F.row_number().over(local))
        .where(
            F.struct("_range", "_local").isin(
                [F.struct(F.lit(b), F.lit(i)) for b, i in targets.values()]
            )
        )
        .select("_range", "_local", value)
        .collect()
    )
    by_place = {(r["_range"], r["_local"]): r[value] for r in picks}
    return n, {k: by_place[t] for k, t in targets.items()}


def interpolated_quantiles(
    df: DataFrame, value: str, fractions: list[float], buckets: int | None = None
) -> dict[float, Decimal | float | None]:
    """Exact linear-interpolation quantiles: value at position 1 + (n - 1) * f.

    Decimal inputs are interpolated in exact decimal arithmetic.
    """

    def places(n: int) -> dict[float, tuple[Decimal, int, int]]:
        out = {}
        for f in fractions:
            h = Decimal(1) + Decimal(n - 1) * Decimal(str(f))
            out[f] = (h, int(floor(h)), int(ceil(h)))
        return out

    n, stats = order_statistics(
        df,
        value,
        lambda n: [p for _, lo, hi in places(n).values() for p in (lo, hi)] if n else [],
        buckets=buckets,
    )
    if n == 0:
        return {f: None for f in fractions}
    out = {}
    for f, (h, lo, hi) in places(n).items():
        a, b = stats[lo], stats[hi]
        if isinstance(a, Decimal):
            out[f] = a + (h - lo) * (b - a)
        else:
            out[f] = float(a) + float(h - lo) * (float(b) - float(a))
    return out
