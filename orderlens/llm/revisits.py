"""Resolving not-modified revisits of a web archive to the responses they repeat.

A crawler that is told "not modified" stores a revisit record without content.
Its content is that of the latest earlier full response for the same canonical
address, if the validators agree. The stored response's headers are then
brought up to date with those that a not-modified answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that describe one transfer or the stored content itself.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)

#: Port 80 of http and 443 of https addresses, which mean the same as none.
DEFAULT_PORT = r"^(?i)(http://[^/?]*):80(?=[/?]|$)|^(https://[^/?]*):443(?=[/?]|$)"


def canonical_url(url: Column) -> Column:
    """Without scheme, fragment, ``www.`` and the scheme's default port, the host lower-cased."""
    plain = F.regexp_replace(F.regexp_replace(url, "#.*$", ""), DEFAULT_PORT, "$1$2")
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r"^www\.", "")
    path = F.regexp_extract(rest, r"^[^/?]*(.*)$", 1)
    return F.concat(host, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _agreement(revisit: Column, response: Column) -> Column:
    """Whether the validators agree; null if the two records share none."""
    tag = lambda h: F.regexp_replace(_header(h, "etag"), "^W/", "")
    return F.coalesce(
        tag(revisit["headers"]) == tag(response["headers"]),
        _header(revisit["headers"], "last-modified") == _header(response["headers"], "last-modified"),
        revisit["payload_digest"] == response["payload_digest"],
    )


def updated_headers(stored: Column, fresh: Column) -> Column:
    """``stored`` with the fields of ``fresh`` that a not-modified answer may change."""
    allowed = F.filter(fresh, lambda h: ~F.lower(h["name"]).isin(*FIXED_HEADERS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for every revisit, with the response that it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at`` (timestamp),
    ``kind`` (response or revisit), ``headers`` (array of name and value) and
    ``payload_digest``. Columns of the result: ``record_id``, ``url``,
    ``captured_at``, ``state``, ``response_id``, ``response_at``, ``headers``,
    ``payload_digest``. ``state`` is

    - ``resolved``: the latest earlier response agrees in ETag, else in
      Last-Modified, else in the payload's digest;
    - ``unverified``: the two share no validator; taken as unchanged;
    - ``changed``: they disagree, so the content is not known;
    - ``missing``: no response is earlier, or the address or time is null.

    In the last two the revisit keeps its own headers and digest. Of responses
    at one time the one with the largest ``record_id`` counts. Repeated rows
    stay; other columns are ignored; an empty table gives an empty result.

    Captures of one address are split by hour, and an hour without an earlier
    response of its own takes the latest of the hours before, of which there is
    one row each. So an address that is crawled all the time is many small tasks.
    """
    record = F.struct("record_id", "captured_at", F.coalesce("headers", F.array()).alias("headers"), "payload_digest")
    known = records.select(
        "record_id", "url", "kind", "captured_at", record.alias("record"), canonical_url(F.col("url")).alias("address"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
        F.date_trunc("hour", "captured_at").alias("hour"),
    )
    response = F.when(F.col("kind") == "response", F.col("record"))
    latest = F.max_by(response, F.when(F.col("kind") == "response", F.struct("at", "record_id")))
    before = Window.partitionBy("address", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    hours_before = Window.partitionBy("address").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        known.where("address is not null and hour is not null").groupBy("address", "hour").agg(latest.alias("last"))
        .withColumn("earlier", F.last("last", ignorenulls=True).over(hours_before)).drop("last")
    )
    joined = (
        known.withColumn("own", latest.over(before)).where(F.col("kind") == "revisit")
        .join(hours, ["address", "hour"], "left")
        .withColumn("response", F.when(F.col("at").isNotNull(), F.coalesce("own", "earlier")))
        .withColumn("agree", _agreement(F.col("record"), F.col("response")))
    )
    state = (
        F.when(F.col("response").isNull(), "missing").when(F.col("agree"), "resolved")
        .when(F.col("agree").isNull(), "unverified").otherwise("changed")
    )
    found = F.col("state").isin("resolved", "unverified")
    taken = lambda name: F.when(found, F.col("response")[name])
    return joined.withColumn("state", state).select(
        "record_id", "url", "captured_at", "state",
        taken("record_id").alias("response_id"), taken("captured_at").alias("response_at"),
        F.when(found, updated_headers(F.col("response.headers"), F.col("record.headers")))
        .otherwise(F.col("record.headers")).alias("headers"),
        F.when(found, F.coalesce("response.payload_digest", "record.payload_digest"))
        .otherwise(F.col("record.payload_digest")).alias("payload_digest"),
    )
