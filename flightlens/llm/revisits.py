"""Resolving not-modified revisits in web archives.

When a server answers 304 Not Modified, an archive stores a revisit record
without a body. The body is that of the latest earlier full response of the
same URL, provided that the validators agree; its headers are brought up to
date with those that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 never replaces: the body's own and those of a single connection or proxy.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """The URL without scheme, user, default port and fragment, its host in small letters; an empty path is /."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(\?[^#]*)?"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"\.?(:80|:443)?$", "")
    path = F.regexp_extract(url, parts, 2)
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.regexp_extract(url, parts, 3))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored headers with the permitted ones of a 304 in place of their namesakes."""
    named = F.transform(F.split(F.lower(F.coalesce(header(update, "connection"), F.lit(""))), ","), F.trim)
    allowed = F.filter(update, lambda h: ~F.lower(h["name"]).isin(FIXED_HEADERS) & ~F.array_contains(named, F.lower(h["name"])))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)


def resolve_revisits(records: DataFrame, period: str = "month") -> DataFrame:
    """For each revisit the response that it repeats.

    ``records`` has record_id, url, captured_at, status and headers (an array
    of name and value). Status 200 is a full response and 304 a revisit;
    others take no part. Returns record_id, url, captured_at, outcome,
    refers_to, refers_to_time and headers. The outcome is

    * ``resolved``: the validators agree. An ETag decides before a
      Last-Modified date; without either, the response must lack both too;
    * ``changed``: they do not, so the body is unknown;
    * ``no response``: no full response is older.

    Only a resolved revisit has a reference and merged headers. Of responses
    captured at one time the largest record_id counts; one captured at the
    revisit's own time is not earlier. Repeated rows give repeated results.
    Records with a null url or time take no part; null headers are empty.

    Each URL's records are searched within a ``period`` of time and the last
    response of earlier periods is handed on, so a URL captured endlessly is
    shared out among tasks.
    """
    empty = F.array().cast("array<struct<name:string,value:string>>")
    known = records.where(F.col("status").isin(200, 304) & F.col("url").isNotNull() & F.col("captured_at").isNotNull()).select(
        "record_id", "url", "captured_at", canonical_url(F.col("url")).alias("page"), F.date_trunc(period, "captured_at").alias("span"),
        (F.col("status") == 200).alias("full"), F.coalesce("headers", empty).alias("headers"))
    response = F.when(F.col("full"), F.struct("record_id", "captured_at", "headers"))
    so_far = Window.partitionBy("page", "span").orderBy("captured_at", "full", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    within = known.withColumn("found", F.last(response, True).over(so_far)).where(~F.col("full"))
    ends = known.groupBy("page", "span").agg(F.max_by(response, F.when(F.col("full"), F.struct("captured_at", "record_id"))).alias("end"))
    earlier = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select("page", "span", F.last("end", True).over(earlier).alias("handed"))
    met = within.join(handed, ["page", "span"]).withColumn("old", F.coalesce("found", "handed"))

    def tag(headers: Column) -> Column:
        return F.regexp_replace(header(headers, "etag"), "^W/", "")

    new, old = F.col("headers"), F.col("old.headers")
    tags = tag(new).eqNullSafe(tag(old))
    dates = header(new, "last-modified").eqNullSafe(header(old, "last-modified"))
    agree = F.when(tag(new).isNotNull(), tags).when(header(new, "last-modified").isNotNull(), dates).otherwise(tags & dates)
    outcome = F.when(F.col("old").isNull(), "no response").when(agree, "resolved").otherwise("changed")
    met = met.withColumn("outcome", outcome)
    only = lambda value: F.when(F.col("outcome") == "resolved", value)
    return met.select("record_id", "url", "captured_at", "outcome", only(F.col("old.record_id")).alias("refers_to"),
                      only(F.col("old.captured_at")).alias("refers_to_time"), only(merged_headers(old, new)).alias("headers"))
