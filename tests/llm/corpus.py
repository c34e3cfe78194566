"""Small synthetic test corpora. They contain no real text, ids or credentials."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kinrate.llm.tables import SCHEMAS
from tests.made_up import to_arrow_table
from tests.support import create_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st".split(),
    "de": "sch ung keit lich ver ge be ein ach ber zu pf ie heit".split(),
    "fr": "eau aux oi que ment elle tre ier ai ou ré vi pa eux".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) pairs covering nulls, empty, blank, non-ASCII and very long texts, and duplicate ids and rows."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 60)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "One"),
        (-5, "ÉCOLE\u00a0École \U0001f600\x1c\x85 \x00  wide"),
        (-6, generate_text(rng, 70_000)),
        (-7, "x" * 100_000),
        (None, generate_text(rng, 50)),
        (None, None),
        (-8, generate_text(rng, 40)),
        (-8, generate_text(rng, 40)),
        (-9, duplicate_text),
        (-9, duplicate_text),
    ]


def to_document_rows(texts: list[tuple]) -> list[tuple]:
    """Expand (id, text) pairs into full ``documents`` rows. Duplicate pairs produce duplicate rows."""
    langs = ["en", "de", None]
    sources = ["web", "web", "books", None]
    return [
        (
            i,
            text,
            langs[(i or 0) % 3],
            sources[(i or 0) % 4],
            len(text) if text else None,
        )
        for i, text in texts
    ]


def make_documents_df(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    return create_dataframe(
        spark, to_document_rows(texts), SCHEMAS["documents"]
    ).repartition(3)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to a directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def get_dataset_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_dataset_table(name: str, scale: str = "sf0.01") -> pd.DataFrame:
    return pd.read_parquet(f"{get_dataset_dir(scale)}/{name}.parquet")
