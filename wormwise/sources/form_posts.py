"""Posted request bodies, one JSON document per row, per site.

Every endpoint's list is exploded with its position, so "the last entry by
(seq, position)" is a plain ``max_by`` over that pair. JSON numbers and
strings are both read as text and converted by the lenient rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCHEMAS = {
    "vendor-forecast": "forecasts array<struct<sku:string,month:string,units:string,source:string>>",
    "marketplace-months": "months array<struct<month:string,units:string,revenue:string,active_days:string>>",
    "pour-sync": "pours array<struct<date:string,cups_24ct:string,cups_12ct:string>>",
    "payroll-week": "week_start string, entries array<struct<employee_id:string,hours:string,pay:string,notes:string>>",
}
_LIST_FIELD = {"vendor-forecast": "forecasts", "marketplace-months": "months", "pour-sync": "pours",
               "payroll-week": "entries"}


def parsed_posts(posts: DataFrame, endpoint: str) -> DataFrame:
    """Posts of one endpoint with the parsed body in ``doc`` (NULL list: unusable)."""
    return posts.filter(F.col("endpoint") == endpoint).select(
        "seq", "site_id", "received_at", F.from_json("body", _SCHEMAS[endpoint]).alias("doc")
    )


def entries(posts: DataFrame, endpoint: str) -> DataFrame:
    """One row per list entry: seq, site_id, position, entry (plus the doc)."""
    field = _LIST_FIELD[endpoint]
    docs = parsed_posts(posts, endpoint)
    return docs.select(
        "seq", "site_id", "received_at", "doc", F.posexplode(F.col(f"doc.{field}")).alias("position", "entry")
    )


_DATE_FIELD = {"vendor-forecast": "entry.month", "marketplace-months": "entry.month", "pour-sync": "entry.date",
               "payroll-week": "doc.week_start"}


def _unreadable_date(endpoint: str) -> Column:
    date = F.col(_DATE_FIELD[endpoint])
    return date.isNotNull() & F.try_to_date(date).isNull()


def dated_entries(posts: DataFrame, endpoint: str) -> DataFrame:
    """The entries whose date can be read; ``rejected_posts`` lists the others."""
    return entries(posts, endpoint).filter(~_unreadable_date(endpoint))


def rejected_posts(posts: DataFrame, endpoint: str) -> DataFrame:
    """Posts whose body has no usable list, and those with an entry whose date can't be read."""
    field = _LIST_FIELD[endpoint]
    unlisted = parsed_posts(posts, endpoint).filter(F.col(f"doc.{field}").isNull()).select(
        "seq", "site_id", F.lit(f"{field} list required").alias("reason"))
    undated = entries(posts, endpoint).filter(_unreadable_date(endpoint)).select(
        "seq", "site_id", F.lit("unreadable date").alias("reason"))
    return unlisted.unionByName(undated.distinct())
