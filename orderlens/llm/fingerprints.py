"""Document fingerprints: one-permutation MinHash in Spark's own functions.

The hashes of a text's word shingles fall into bins by their first bits, and
each bin keeps its smallest. An empty bin borrows from one that is not, tried in
an order which the bin's number fixes, so equal sets borrow alike. Of each bin
only the low-order bits are kept. Two fingerprints agree in a bin by chance now
and then, and the likeness corrects for that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 8
#: Bins tried for an empty one before it ranks all that are filled.
PROBES = 8

#: Borders of ranges that are compared with a key one by one.
BORDERS_AT_ONCE = 100

_VALUE_BITS = 64 - BIN_BITS
_EMPTY = (1 << _VALUE_BITS) - 1


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _shingle_hashes(text: Column) -> Column:
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        each = F.transform(
            F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*(w[i + j] for j in range(SHINGLE)))
        )
        return F.when(F.size(w) >= SHINGLE, each).otherwise(F.array(F.xxhash64(w)))

    return _bound(words, hashes)


def minhash_bins(text: Column) -> Column:
    """An array of ``BINS`` small numbers, equal for equal sets of shingles."""
    # one entry a bin that sorts behind all hashes of the bin
    markers = F.array(*(F.lit((b << _VALUE_BITS) + _EMPTY) for b in range(-BINS // 2, BINS // 2)))
    bin_of = lambda h: F.shiftright(h, _VALUE_BITS)
    least = _bound(
        F.sort_array(F.concat(_shingle_hashes(text), markers)),
        lambda a: F.filter(a, lambda h, i: (i == 0) | (bin_of(h) != bin_of(a[F.greatest(i - 1, F.lit(0))]))),
    )
    filled = F.transform(least, lambda h: F.when(h.bitwiseAND(_EMPTY) != _EMPTY, h))

    def densified(bins: Column) -> Column:
        def lender(i: Column) -> list[Column]:
            probes = [bins[F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")] for t in range(PROBES)]
            ranked = F.transform(
                F.filter(bins, lambda h: h.isNotNull()),
                lambda h: F.struct(F.xxhash64(bin_of(h), i).alias("rank"), h.alias("hash")),
            )
            return [*probes, F.array_min(ranked)["hash"]]

        return F.transform(bins, lambda h, i: F.coalesce(h, *lender(i)).bitwiseAND((1 << KEPT_BITS) - 1).cast("short"))

    return _bound(filled, densified)


def packed(bins: Column) -> Column:
    """The bins as a string of hexadecimal digits."""
    return F.lower(F.array_join(F.transform(bins, lambda b: F.lpad(F.hex(b), KEPT_BITS // 4, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(BINS))
    chance = 2.0 ** -KEPT_BITS
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))


def range_of(key: Column, borders: list) -> Column:
    """How many of the sorted ``borders`` are not above ``key``; none for a null.

    Every hundredth border is looked at first, and then those up to the next one.
    """
    upto = lambda some: F.size(F.filter(some, lambda border: border <= key))
    every = F.array(*map(F.lit, borders))
    rough = F.greatest(upto(F.array(*map(F.lit, borders[::BORDERS_AT_ONCE]))) - 1, F.lit(0)) * BORDERS_AT_ONCE
    return _bound(rough, lambda start: start + upto(F.slice(every, start + 1, BORDERS_AT_ONCE))) if borders else F.lit(0)


def with_next(rows: DataFrame, key: str, ranges: int | None = None) -> DataFrame:
    """Every row with the row after it in the order of the number ``key`` as the
    struct ``next``; the last row is followed by the first.

    The keys are cut into ranges of like size, as many as Spark's shuffles have
    partitions unless stated, and the first row of each is also handed to the range
    before. So no window spans more than one range, and only their borders come to
    the driver. Nulls come first. Rows with equal keys follow one another in no
    stated order.
    """
    ranges = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / ranges for i in range(1, ranges)] or [0.5]
    borders, least, nulls = rows.select(
        F.percentile_approx(key, cuts, 100 * ranges), F.min(key), F.count_if(F.col(key).isNull())
    ).first()
    # a border is the first key of its range, as long as it is one of the table's
    heads = sorted(set(borders or []) - {least})
    own = range_of(F.col(key), heads)
    place = lambda at, order: F.struct(at.cast("int").alias("at"), F.lit(order).alias("order"))
    leads = F.when(F.coalesce(F.col(key).isin(heads), F.lit(False)), place(own - 1, 1))
    closes = F.when(F.col(key).eqNullSafe(F.lit(None if nulls else least)), place(F.lit(len(heads)), 2))
    window = Window.partitionBy("_place.at").orderBy("_place.order", F.col(key).asc_nulls_first())
    return (
        rows.withColumn("_place", F.explode(F.array_compact(F.array(place(own, 0), leads, closes))))
        .withColumn("next", F.lead(F.struct(*rows.columns)).over(window))
        .where(F.col("_place.order") == 0)
        .drop("_place")
    )


def fingerprint_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, bins): every whole text with its fingerprint.

    A null text counts as empty. Texts without words share a fingerprint, and a
    text shorter than a shingle has its word sequence as its only one. Repeated
    rows stay; other input columns are ignored; an empty table gives none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return documents.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), minhash_bins(whole).alias("bins"))
