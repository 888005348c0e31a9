"""Preparation of a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; its
result is written as Parquet and read again as the next stage's documents.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import line_quality, near_duplicates, packing, personal_data, repeated_lines
from quire.session import materialize


#: Percent of shared shingles from which a document counts as a copy of another.
COPY_SIMILARITY = 80


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts."""
    return line_quality.keep_good_documents(spark, docs, tables_dir)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; documents made of them only are dropped."""
    cut = repeated_lines.remove_repeated_lines(docs)
    return _with_length(cut).filter("n_chars > 0")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.keep_one_of_each(docs, similarity=COPY_SIMILARITY).select(*docs.columns)


def redact_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _with_length(personal_data.redact_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign the tokens of all remaining documents to training sequences."""
    return packing.packed_sequences(spark, docs)


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
