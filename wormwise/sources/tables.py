"""Load the landed Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Day, week and month boundaries are UTC throughout the library."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters push into the Parquet scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def read_deduplicated(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table whose rows may be landed twice, keeping one copy.

    Rows equal on the landing key are copies of one fetch, so dropping them
    on that key is exact.
    """
    keys = LANDING_KEYS[name]
    return read_table(spark, root, name).dropDuplicates(keys)


# Landing keys: rows equal on these columns are the same fetch landed twice.
LANDING_KEYS = {
    "store_orders": ["id", "fetched_at"],
    "catalog_variants": ["variant_id", "fetched_at"],
    "invoice_csv_lines": ["file_id", "line_no"],
}
