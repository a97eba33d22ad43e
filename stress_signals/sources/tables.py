"""Typed readers for the monitor's input tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files). Readers declare the schema instead of inferring it and select only
the columns a job asks for, so Parquet column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("source_rank", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error_kind", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

ENTITIES_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("entity_kind", T.StringType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

SUBSCRIPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("recipients", T.StringType()),
        T.StructField("send_when_quiet", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("rolling_window", T.IntegerType()),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("include_repo", T.BooleanType()),
        T.StructField("hy_level", T.DoubleType()),
        T.StructField("bbb_level", T.DoubleType()),
        T.StructField("z_level", T.DoubleType()),
        T.StructField("spread_bps_level", T.DoubleType()),
        T.StructField("rrp_z_level", T.DoubleType()),
        T.StructField("repo_z_level", T.DoubleType()),
        T.StructField("send_only_on_alert", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "series_observations": OBSERVATIONS_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "series_catalog": CATALOG_SCHEMA,
    "entities": ENTITIES_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "monitor_settings": SETTINGS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read one table of the monitor under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "series_observations")


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "series_catalog")


def entities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "entities")


def subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscriptions")


def monitor_settings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "monitor_settings")
