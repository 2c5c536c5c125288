"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "ÉTÉ été   no break \x00 \x1c 🚣‍♀️ 船 İ",
    "!!! ... ???",
    "x" * 70_000,
    "x" * 69_999 + "y",
    "again " * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "shard size tokens family leaf rank row listed count file offset tie_break overlap cell label".split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(4)}"
    return edited_words


def make_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions in operators."""
    return make_df(spark, rows, "doc_id long, text string").withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
