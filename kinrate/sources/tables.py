"""Schemas and readers for the source tables, each stored as ``<name>.parquet`` in one data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

SCHEMAS = {
    "ratings": "seq bigint, user_id string, business_id string, stars double",
    "rating_requests": "seq bigint, user_id string, business_id string, stars double",
    "user_profiles": (
        "seq bigint, user_id string, useful bigint, compliment_hot bigint, fans bigint, "
        "review_count bigint, average_stars double"
    ),
    "business_profiles": "seq bigint, business_id string, review_count bigint, stars double",
    "rating_feed": (
        "event_id bigint, user_id string, business_id string, stars double, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "rating_lines": "seq bigint, file_name string, line string",
    "request_lines": "seq bigint, file_name string, line string",
    "user_lines": "seq bigint, line string",
    "business_lines": "seq bigint, line string",
}

INPUT_TABLES = ("ratings", "rating_requests", "user_profiles", "business_profiles")
REQUEST_COLUMNS = ("seq", "user_id", "business_id")

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating requests without their held-out stars to prevent label leakage."""
    return read_table(spark, data_dir, "rating_requests").select(*REQUEST_COLUMNS)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that processes each file once, including files moved in with an old timestamp."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's Parquet files as a streaming DataFrame."""
    # A glob pattern lets the path match either a single file or a directory of files.
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals, such as settings or model statistics, without a Python worker."""
    structs = (F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
