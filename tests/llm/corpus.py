"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricecast.llm.tables import SCHEMAS

SYLLABLES = "ka lo mi ren tu sha vel or din pa que ço".split()
STOP_WORDS = "the of and to in is that with".split()

# The operators' intermediate and output column names, used to test collisions with input columns.
CONFLICTING_COLUMNS = (
    "identity _identity _identity_ words _keys _draw _node _cell _before _found _cut _intervals "
    "_copies _copy _row _scored _noise node keys draw fingerprint votes kept offset anchors"
).split()


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate text from synthetic words, with sentence and line breaks."""
    rng, parts = random.Random(seed), []
    for position in range(n_words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        parts.append(rng.choice(STOP_WORDS) if rng.random() < 0.3 else synthetic_word)
        parts.append(
            ".\n" if position % 33 == 32 else ". " if position % 11 == 10 else " "
        )
    return "".join(parts).strip()


def junk(seed: int, n_words: int = 120) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    text = generate_prose(seed, n_words)
    return (
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
    )[seed % 3]


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) pairs with nulls, blanks, special characters, duplicate rows and ids, and a very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r\x0b\x0c"),
        (903, "One"),
        (904, "two  WORDS"),
        (905, "Ünï cödé 😀 \x00nul \x1c\x85 İstanbul line\r\nend"),
        (906, generate_prose(906)),
        (906, generate_prose(906)),
        (907, generate_prose(907)),
        (907, generate_prose(908)),
        (None, generate_prose(909)),
        (None, None),
        (-5, "echo " * 300),
        (910, generate_prose(910, 30_000)),
    ]


def documents(
    spark: SparkSession, texts: list[tuple], sources: tuple = ("web", "books", None)
) -> DataFrame:
    """Create a three-partition DataFrame with the `documents` schema and some null metadata values."""
    rows = [
        (
            doc_id,
            text,
            ("en", None, "de")[(doc_id or 0) % 3],
            sources[(doc_id or 0) % len(sources)],
            text and len(text) or None,
        )
        for doc_id, text in texts
    ]
    return create_df(spark, SCHEMAS["documents"], rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert [
        tuple(row) for row in df.select(CONFLICTING_COLUMNS).distinct().collect()
    ] == [tuple(CONFLICTING_COLUMNS)]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
    )
