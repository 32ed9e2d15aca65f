"""Small frames for the text operators' tests; all texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int, str | None] | list[tuple], source: str = "a") -> DataFrame:
    """Documents of (doc_id, text), all of one source."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(i, t, "en", source, None if t is None else len(t)) for i, t in pairs]
    return spark.createDataFrame(rows, DOCUMENTS)


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}
