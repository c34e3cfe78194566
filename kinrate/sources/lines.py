"""Read raw input files as numbered lines.

Every line must be accounted for, so files are read as text: the CSV and JSON readers drop blank
lines, interpret quotes and lose line positions. Large files are split across tasks as usual.
Lines are parsed during the scan, after which only rejected lines retain their raw text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from kinrate.runtime.scratch import materialize, materialize_and_count
from kinrate.sources.tables import FILES_PER_BATCH, file_stream_reader

LINEAGE_COLUMNS = ("source", "line_no")
LINEAGE_SCHEMA = "source string, line_no bigint"
FILE_METADATA_COLUMNS = ("n_bytes", "modified_at")

OK = "ok"
HEADER = "header"

# Each split's offsets take five numbers, so this limit keeps the broadcast under 100 MB. Above it, use a shuffle join.
MAX_BROADCAST_SPLITS = 1_000_000

# A file, directory or glob, or a subset of the paths returned by ``list_files``.
Files = str | Sequence[str]


def _scan(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    *extra_columns: Column,
) -> DataFrame:
    raw_lines = (
        reader.schema("line string")
        .options(lineSep="\n", recursiveFileLookup=True)
        .text(path)
    )
    return raw_lines.select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("split"),
        F.expr("if(endswith(line, chr(13)), left(line, length(line) - 1), line)").alias(
            "line"
        ),
        *extra_columns,
    ).withColumn("digest", F.xxhash64("line"))


def _file_metadata_columns() -> list[Column]:
    fields = ("file_size", "file_modification_time")
    return [
        F.col(f"_metadata.{field}").alias(name)
        for field, name in zip(fields, FILE_METADATA_COLUMNS)
    ]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that a scan of ``path`` would read, in the same format as its ``source`` column."""
    return sorted(
        uri.replace(":///", ":/", 1) for uri in _scan(spark.read, path).inputFiles()
    )


def list_files_excluding(spark: SparkSession, path: str, other_path: str) -> Files:
    """Return the files under ``path``, excluding those under ``other_path``."""
    all_files = set(list_files(spark, path))
    remaining = all_files.difference(list_files(spark, other_path))
    if all_files and not remaining:
        raise ValueError(f"{path} holds no files but those of {other_path}")
    return path if remaining == all_files else sorted(remaining)


def _as_globs(files: Files) -> list[str]:
    if isinstance(files, str):
        return [files]
    return [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri)) for uri in files]


def scan_files(spark: SparkSession, files: Files) -> DataFrame:
    """Read the files as text, in the format expected by ``number_lines``."""
    scan = _scan(spark.read, _as_globs(files))
    return scan if files else scan.filter(F.lit(False))


def stat_files(spark: SparkSession, files: Files) -> DataFrame:
    """Return ``source`` and ``FILE_METADATA_COLUMNS`` for each non-empty file, without opening it."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(_as_globs(files))
    )
    file_metadata = listing.select(
        F.col("_metadata.file_path").alias("source"), *_file_metadata_columns()
    )
    return file_metadata.filter(F.lit(bool(files)) & (F.col("n_bytes") > 0))


def iter_filename_batches(
    listing: DataFrame, files_per_batch: int
) -> Iterator[list[str]]:
    """Yield the sorted ``source`` paths of a materialized listing, collecting only one batch at a time."""
    remaining = sources = listing.select("source")
    while batch := [
        row.source for row in remaining.orderBy("source").take(files_per_batch)
    ]:
        yield batch
        if len(batch) < files_per_batch:
            return
        remaining = sources.filter(F.col("source") > batch[-1])


def stream_files(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files arriving in a directory, for ``number_lines``. A file never spans micro-batches.

    Every line includes its file's ``FILE_METADATA_COLUMNS``, captured before the file was read.
    """
    return _scan(
        file_stream_reader(spark, files_per_batch), input_dir, *_file_metadata_columns()
    )


def number_lines(scan: DataFrame, spark: SparkSession) -> DataFrame:
    """Assign line numbers to a raw or parsed text scan without sorting the lines.

    Returns ``source`` (the file path), ``line_no`` (1-based within the file), ``seq`` (1-based across all
    files in path order), ``equals_first`` (whether the line matches its file's first line) and the scan's
    other columns, including ``digest``, a hash of the line's text.
    """
    # Row IDs (``slot``) are consecutive within a split. Materializing keeps them stable for both passes below.
    split_keys = {
        "task": F.spark_partition_id(),
        "split_key": F.xxhash64("source", "split"),
    }
    lines = materialize(
        scan.withColumns({**split_keys, "slot": F.monotonically_increasing_id()}), spark
    )
    split_stats = lines.groupBy("source", "split", *split_keys).agg(
        F.count("*").alias("length"),
        F.min("slot").alias("first_slot"),
        F.min_by("digest", "slot").alias("opening"),
    )
    # These windows process only one small row per input split, the same list Spark used to plan the scan.
    file_window = Window.partitionBy("source").orderBy("split")
    global_window = Window.orderBy("source", "split")
    base_offset = 1 - F.col("length") - F.col("first_slot")
    offsets, n_splits = materialize_and_count(
        split_stats.select(
            *split_keys,
            (F.sum("length").over(global_window) + base_offset).alias("to_seq"),
            (F.sum("length").over(file_window) + base_offset).alias("to_line_no"),
            F.first("opening").over(file_window).alias("first_digest"),
        )
    )
    return lines.join(
        F.broadcast(offsets) if n_splits <= MAX_BROADCAST_SPLITS else offsets,
        list(split_keys),
    ).select(
        "source",
        (F.col("slot") + F.col("to_line_no")).alias("line_no"),
        (F.col("slot") + F.col("to_seq")).alias("seq"),
        (F.col("digest") == F.col("first_digest")).alias("equals_first"),
        *scan.drop("source", "split").columns,
    )


def get_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid parsed lines, without their raw text."""
    return parsed_lines.filter(F.col("status") == OK).drop("status", "line", "digest")


def get_rejected_lines(parsed_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected lines with their lineage columns, ``reason``, raw ``line`` and any ``extra_columns``."""
    rejected_lines = parsed_lines.filter(~F.col("status").isin(OK, HEADER))
    return rejected_lines.select(
        *LINEAGE_COLUMNS, F.col("status").alias("reason"), "line", *extra_columns
    )
