"""Declared schemas of the input tables and a validating reader.

Every job reads its inputs through :func:`read_table`, which checks that the
stored Parquet columns exist with the declared types.  Safe widenings (for
example ``int`` stored where ``bigint`` is declared) are cast; anything else
raises, so a job never runs on a table it misunderstands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFESTO_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

MANIFESTOS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("election_year", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("declared_pages", T.IntegerType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

WORD_VECTORS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.DoubleType())),
    ]
)

TOPIC_TERMS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("dictionary", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)

STOP_LISTS = T.StructType(
    [
        T.StructField("lexicon", T.StringType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("word", T.StringType()),
    ]
)

REWRITE_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("replacement", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "manifesto_lines": MANIFESTO_LINES,
    "manifestos": MANIFESTOS,
    "word_vectors": WORD_VECTORS,
    "topic_terms": TOPIC_TERMS,
    "stop_lists": STOP_LISTS,
    "rewrite_rules": REWRITE_RULES,
}

_WIDENINGS = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ByteType, T.IntegerType),
    (T.ByteType, T.LongType),
    (T.FloatType, T.DoubleType),
    (T.IntegerType, T.DoubleType),
    (T.LongType, T.DoubleType),
    (T.TimestampNTZType, T.TimestampType),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(stored, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    return (type(stored), type(declared)) in _WIDENINGS


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in declared order, casting safe widenings.

    Raises ``ValueError`` naming every missing column or incompatible type.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
            continue
        have = stored[field.name]
        if not _compatible(have, field.dataType):
            problems.append(
                f"column {field.name} is {have.simpleString()}, expected {field.dataType.simpleString()}"
            )
            continue
        col = F.col(field.name)
        cols.append(col if have == field.dataType else col.cast(field.dataType).alias(field.name))
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<tables_dir>/<name>.parquet`` and validate it."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema, name) if schema is not None else df


class Tables:
    """Lazy access to the input tables of one folder, e.g. ``Tables(spark, d).manifestos``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
