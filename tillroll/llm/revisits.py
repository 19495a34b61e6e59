"""Resolution of web-archive revisit records to the responses they stand for.

A crawler that is told "not modified" stores a revisit record without content. It is
resolved to the latest earlier full response of the same canonical URL, provided that
the validators agree, and gets that response's headers, updated with those that a
not-modified answer may change.

All steps are built-in DataFrame functions; record contents are not moved. A URL that
has a third of all records is spread over many tasks: records are sorted by URL and
time, each partition fills in its own, and what it can't know comes from one row for
each URL and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

# Headers of a not-modified answer that replace those of the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """``url`` in the form under which captures of one page are compared: scheme and host
    in lower case and without "www.", no default port or fragment, and no slash at the end of
    the path. The query stays as it is."""
    u = F.regexp_replace(F.trim(url), r"#.*$", "")
    head = F.lower(F.regexp_extract(u, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    rest = F.regexp_replace(u, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*", "")
    head = F.regexp_replace(F.regexp_replace(head, r"^www\.", ""), r":(80|443)$", "")
    return F.concat(head, F.regexp_replace(rest, r"^([^?]*?)/+(\?|$)", "$1$2"))


def _lower_keys(headers: Column) -> Column:
    """``headers`` (map) with names in lower case; of repeated names the last counts."""
    entries = F.coalesce(F.map_entries(headers), F.expr("array()"))
    return F.aggregate(
        entries,
        F.expr("cast(map() as map<string, string>)"),
        lambda m, e: F.map_concat(
            F.map_filter(m, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])
        ),
    )


def resolve_revisits(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Every revisit among ``records`` with the response it stands for.

    ``records`` has record_id, url, fetched_at, kind ("response" or "revisit"), status,
    headers (map of strings) and digest (of the content); other columns are ignored.
    Returns record_id, url, fetched_at, outcome, response_id, response_at and headers:

    * "resolved": the latest response with status 200 before the revisit agrees with it
      in every validator both have (digest, etag, last-modified); headers are merged;
    * "changed": a validator differs, so the page must be fetched again;
    * "unvalidated": the two have no validator in common;
    * "missing": there is no earlier full response, or URL or time are null.

    Of records with equal times the smaller record_id counts as the earlier. Records
    that are repeated outright give repeated rows.
    """
    headers = _lower_keys(F.col("headers"))
    rows = records.where("kind = 'revisit' or (kind = 'response' and status = 200)").select(
        "record_id", "url", "fetched_at", "kind", "digest", headers.alias("headers")
    )
    rows = rows.withColumn("page", canonical_url(F.col("url")))
    full = (F.col("kind") == "response") & F.col("page").isNotNull() & F.col("fetched_at").isNotNull()
    response = F.when(full, F.struct("fetched_at", "record_id", "digest", "headers"))
    rows = rows.withColumn("response", response)
    order = ["page", "fetched_at", "record_id"]
    rows = materialize(
        spark, rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "revisits"
    )
    within = Window.partitionBy("part", "page").orderBy("fetched_at", "record_id")
    rows = rows.withColumn("near", F.last("response", True).over(within))
    # What each partition leaves to the next ones of the same page.
    ends = rows.where("response is not null").groupBy("page", "part").agg(
        F.max_by("response", F.struct("fetched_at", "record_id")).alias("end")
    )
    parts = rows.select("page", "part").distinct().join(ends, ["page", "part"], "left")
    before = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("page", "part", F.last("end", True).over(before).alias("far")).where("far is not null")
    revisits = rows.where("kind = 'revisit'").join(carried, ["page", "part"], "left")
    known = F.when(F.col("fetched_at").isNotNull(), F.coalesce("near", "far"))
    revisits = revisits.withColumn("r", known)
    # Not-modified answers compare entity tags without regard to their weakness.
    tags = [F.regexp_replace(F.trim(h["etag"]), "^W/", "") for h in (F.col("headers"), F.col("r.headers"))]
    dates = [h["last-modified"] for h in (F.col("headers"), F.col("r.headers"))]
    pairs = [(F.col("digest"), F.col("r.digest")), tags, dates]
    agree = F.array(*[a == b for a, b in pairs])
    outcome = (
        F.when(F.col("r").isNull(), "missing")
        .when(F.exists(agree, lambda x: ~x), "changed")
        .when(F.exists(agree, lambda x: x), "resolved")
        .otherwise("unvalidated")
    )
    updates = F.map_filter("headers", lambda k, _: k.isin(*UPDATED_HEADERS))
    kept = F.map_filter("r.headers", lambda k, _: ~F.array_contains(F.map_keys(updates), k))
    resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "fetched_at",
        "outcome",
        F.when(resolved, F.col("r.record_id")).alias("response_id"),
        F.when(resolved, F.col("r.fetched_at")).alias("response_at"),
        F.when(resolved, F.map_concat(kept, updates)).alias("headers"),
    )
