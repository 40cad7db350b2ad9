"""Bodies for crawl records that only say "not modified".

A web archive stores a full response once and later visits to an unchanged page as *revisit*
records without a body. Each revisit gets the body of the latest earlier full response to the
same canonical URL, if its validators agree that this is the version it means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe a stored body; a "not modified" answer must not change them.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]


def canonical_url(url: Column) -> Column:
    """One spelling per page: lower-case scheme and host, no default port, fragment or empty path, sorted parameters."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    origin = F.lower(F.regexp_extract(url, r"^([^:/?]+://[^/?]*)", 1))
    origin = F.regexp_replace(F.regexp_replace(origin, r"^(http://[^/]*):80$", "$1"), r"^(https://[^/]*):443$", "$1")
    rest = F.regexp_extract(url, r"^[^:/?]+://[^/?]*(.*)$", 1)
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    path = F.when(path == "", "/").otherwise(path)
    known = F.concat(origin, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(origin == "", url).otherwise(known)


def _header(headers: str, name: str) -> Column:
    value = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name)
    return F.get(value, 0)["value"]


def _lowered(headers: str) -> Column:
    """Headers under lower-case names; values under several spellings of one name are joined by commas, in order of the spelling."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    named = lambda name: F.filter(F.array_sort(F.map_entries(headers)), lambda e: F.lower(e["key"]) == name)
    return F.map_from_arrays(names, F.transform(names, lambda name: F.array_join(F.transform(named(name), lambda e: e["value"]), ", ")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every record, with body and headers filled in for revisits.

    ``records`` has ``record_id`` (unique), ``type`` ('response' or 'revisit'), ``url``, ``date``,
    ``headers`` (map of strings) and ``body``. Adds ``resolution``: 'full' for responses, and for
    revisits 'resolved', 'changed' (a validator differs), 'unproven' (no validator to compare) or
    'missing' (no earlier response); ``source_id`` names the response that gave the body. Entity
    tags count before modification dates and compare without their weak mark. The headers of a
    resolved revisit update the stored ones, except those that describe the body. Of several
    responses at one moment the largest ``record_id`` counts; a response at the revisit's own
    moment is not earlier. Records with a null URL or date, or of another type, are never matched.

    A URL's records are dealt into about the square root of their number of time buckets, so that
    one page with a large part of all visits is no single task. Bodies move only once, to the
    revisits that take them.
    """
    etag = F.regexp_replace(_header("headers", "etag"), "^W/", "")
    visits = records.where("url is not null and date is not null and type in ('response', 'revisit')").select(
        "record_id", "type", "date", canonical_url(F.col("url")).alias("page"), etag.alias("etag"), _header("headers", "last-modified").alias("modified")
    )
    spans = visits.groupBy(F.col("page").alias("of")).agg(F.min("date").alias("first"), F.max("date").alias("last"), F.sqrt(F.count("*")).alias("buckets"))
    seconds = lambda c: F.col(c).cast("timestamp").cast("double")
    spot = F.floor((seconds("date") - seconds("first")) / F.greatest(seconds("last") - seconds("first"), F.lit(1.0)) * F.col("buckets"))
    visits = visits.join(spans, F.col("page") == F.col("of")).withColumn("bucket", spot).drop("of", "first", "last", "buckets")
    answer = F.when(F.col("type") == "response", F.struct("date", "record_id", "etag", "modified"))
    visits = visits.withColumn("answer", answer)

    # The latest response of all earlier buckets, then of the same bucket.
    before = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = visits.groupBy(F.col("page").alias("of"), F.col("bucket").alias("at")).agg(F.max("answer").alias("best"))
    carried = carried.select("of", "at", F.max("best").over(before).alias("carried"))
    earlier = Window.partitionBy("page", "bucket").orderBy(F.unix_micros(F.col("date").cast("timestamp"))).rangeBetween(Window.unboundedPreceding, -1)
    visits = visits.withColumn("near", F.max("answer").over(earlier))
    visits = visits.where("type = 'revisit'").join(carried, (F.col("page") == F.col("of")) & (F.col("bucket") == F.col("at")))
    found = F.coalesce("near", "carried")
    tags, dates = F.col("etag") == found["etag"], F.col("modified") == found["modified"]
    state = (
        F.when(found.isNull(), "missing")
        .when(F.coalesce(tags, dates), "resolved")
        .when(F.coalesce(tags, dates).isNull(), "unproven")
        .otherwise("changed")
    )
    matches = visits.select(F.col("record_id").alias("visit"), state.alias("resolution"), F.when(state == "resolved", found["record_id"]).alias("source_id"))

    # Only revisits are joined. One without a source looks for itself among the responses, in vain.
    columns = [c for c in records.columns if c not in ("resolution", "source_id")]
    records, revisit = records.select(columns), F.coalesce(F.col("type") == "revisit", F.lit(False))
    stored = records.where("type = 'response'").select(F.col("record_id").alias("stored_id"), F.col("headers").alias("old_headers"), F.col("body").alias("old_body"))
    joined = records.where(revisit).join(matches, F.col("record_id") == F.col("visit"), "left")
    joined = joined.join(stored, F.coalesce("source_id", "record_id") == F.col("stored_id"), "left")
    newer = F.map_filter(_lowered("headers"), lambda k, _: ~k.isin(BODY_HEADERS))
    kept = F.map_filter(_lowered("old_headers"), lambda k, _: ~F.array_contains(F.map_keys(newer), k))
    resolved = F.col("resolution") == "resolved"
    values = {
        "headers": F.when(resolved, F.map_concat(kept, newer)).otherwise(F.col("headers")),
        "body": F.when(resolved, F.col("old_body")).otherwise(F.col("body")),
    }
    filled = joined.select(*[values.get(c, F.col(c)).alias(c) for c in columns], F.coalesce("resolution", F.lit("missing")).alias("resolution"), "source_id")
    full = F.when(F.col("type") == "response", "full").alias("resolution")
    return records.where(~revisit).select(*columns, full, F.lit(None).cast(filled.schema["source_id"].dataType).alias("source_id")).unionByName(filled)
