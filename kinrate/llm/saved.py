"""Persist models and manifests across runs as Parquet tables and one line of JSON metadata."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kinrate.runtime import files
from kinrate.sources.tables import literal_table


def save_tables(
    spark: SparkSession, path: str, metadata: dict[str, Any], **tables: DataFrame
) -> None:
    """Write the tables to a new directory. Metadata is written last, so a partial write cannot be loaded."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    literal_table(spark, [[json.dumps(metadata)]], "value string").write.text(
        f"{path}/description"
    )


def load_tables(
    spark: SparkSession, path: str, *table_names: str
) -> tuple[dict[str, Any], list[DataFrame]]:
    """Return the saved metadata and a lazy DataFrame for each requested table."""
    lines = (
        spark.read.text(f"{path}/description").take(1)
        if files.exists(spark, f"{path}/description")
        else []
    )
    if not lines:
        raise FileNotFoundError(f"nothing has been saved in full at {path}")
    return json.loads(lines[0].value), [
        spark.read.parquet(f"{path}/{name}") for name in table_names
    ]
