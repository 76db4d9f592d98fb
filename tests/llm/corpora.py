"""Test corpus builders and assertion helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables for generating text in synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to na mi ri yo shi tsu".split(),
    "br": "br gr sch ung ach ei pf ver keit ö ß".split(),
    "lo": "lo la ció ado que ña es ar mente í".split(),
    "cy": "ба во ги ду же зи ко лу мы ня".split(),
    "el": "λο μα νε πι ρυ σω τη φα".split(),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12345 !!!",
    "x",
    "😀 İK ß\u00a0ǅ \ufeff\x00 e\u0301",
    "<|endoftext|> It's",
)

# Intermediate column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "row key suspect words verdict identity at block rank place first copies rate found parts count".split()


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def _table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def corpus(
    spark: SparkSession, rows: Iterable[Sequence] = (), num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    return spark.createDataFrame(_table(rows)).repartition(num_partitions)


def write_corpus(folder: Path, rows: Iterable[Sequence] = ()) -> str:
    pq.write_table(_table(rows), folder / "documents.parquet")
    return str(folder)


def with_clashing_columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        "*",
        *[
            F.lit(f"own {name}").alias(name)
            for name in [*INTERNAL_COLUMN_NAMES, "a.b c"]
        ],
    )


def assert_keeps_clashing_columns(result: DataFrame) -> None:
    row = result.first()
    assert all(row[name] == f"own {name}" for name in [*INTERNAL_COLUMN_NAMES, "a.b c"])


def query_duckdb(sql: str, folder: str, table: str) -> list[tuple]:
    with duckdb.connect() as db:
        db.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet')"
        )
        return db.sql(sql).fetchall()


def read_texts(folder: str) -> dict[int, str | None]:
    return dict(query_duckdb("SELECT doc_id, text FROM documents", folder, "documents"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        marker in get_physical_plan(df) for marker in ("Python", "Pandas", "Arrow")
    )
