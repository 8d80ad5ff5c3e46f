"""Small document tables for the corpus tests; all texts are made up for the test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def corpus(spark: SparkSession, texts: dict | list) -> DataFrame:
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in pairs], SCHEMA)


def written(spark: SparkSession, folder: str, texts: dict | list) -> str:
    """The folder of a data set that holds the documents."""
    corpus(spark, texts).write.parquet(f"{folder}/documents.parquet")
    return folder
