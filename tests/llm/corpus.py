"""Small synthetic corpora for the tests."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def passage(prefix: str, num_words: int, start: int = 0) -> str:
    """Return a string of distinct numbered words that are unique to the prefix."""
    return " ".join(f"{prefix}_{i}" for i in range(start, start + num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "12 34 !!",
    "no\u00a0break\u2003here \x1c \x00 e\u0301 \U0001f697 İß",
    "twice the same",
    "twice the same",
    passage("long", 150_000),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents with sequential ids starting at 0."""
    return create_local_df(spark, enumerate(texts), DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one with a dotted name."""
    return df.withColumns(
        {name: F.create_map(F.lit(1), F.lit(2)) for name in [*columns, "a.b"]}
    )
