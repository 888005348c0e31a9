"""Term counts, TF-IDF, top-k lists and sparse feature rows.

Counting is always a ``groupBy`` with map-side partial aggregation, so the
heavily skewed word distribution is combined before any shuffle.  Document
frequencies come from an aggregation by word joined back on the word (not a
window partitioned by word, which would put every row of a frequent word in
one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir


def term_counts(tokens: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, word, n``: occurrences of each word within each key group."""
    return tokens.groupBy(*keys, "word").agg(F.count("*").alias("n"))


def tf_idf(counts: DataFrame, group: str) -> DataFrame:
    """TF-IDF with each ``group`` value as one document, natural log, no smoothing.

    ``counts`` has ``group, word, n``.  tf = n / group total; idf =
    ln(N / df) with N the number of groups with a token and df the number of
    groups using the word.
    """
    totals = counts.groupBy(group).agg(F.sum("n").alias("_total"))
    n_groups = totals.select(F.count("*")).scalar()
    df = counts.groupBy("word").agg(F.count("*").alias("_df"))
    return (
        counts.join(totals, group)
        .join(df, "word")
        .select(
            group,
            "word",
            "n",
            (F.col("n") / F.col("_total")).alias("tf"),
            F.log(n_groups / F.col("_df")).alias("idf"),
        )
        .withColumn("tf_idf", F.col("tf") * F.col("idf"))
    )


def _deviation(observed: Column, row: Column, column: Column, total: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)


def log_likelihood_ratio(n: Column, row: Column, column: Column, total: Column) -> Column:
    """Log-likelihood ratio for independence of a 2x2 table with ``n`` in its first cell.

    ``row`` and ``column`` are the totals of that cell's row and column.
    """
    n, r, c, t = (x.cast("double") for x in (n, row, column, total))
    return 2 * (
        _deviation(n, r, c, t)
        + _deviation(r - n, r, t - c, t)
        + _deviation(c - n, t - r, c, t)
        + _deviation(t - r - c + n, t - r, t - c, t)
    )


def top_k(df: DataFrame, group: str | list[str] | None, score: str, k: int, digits: int | None = None) -> DataFrame:
    """Rows whose rank within ``group`` is at most ``k``, ties at the cut kept.

    rank = 1 + the number of rows of the group with a strictly greater score
    (``rank()``), optionally comparing scores rounded to ``digits`` places.
    Spark evaluates the filter as a group limit before the shuffle.
    """
    key = F.round(F.col(score), digits) if digits is not None else F.col(score)
    w = (Window.partitionBy(group) if group else Window.partitionBy()).orderBy(key.desc())
    return df.withColumn("rank", F.rank().over(w).cast("long")).filter(F.col("rank") <= k)


def index_words(words: DataFrame, out: str = "feature_index") -> DataFrame:
    """Give each distinct word its 0-based position in code point order.

    The words are range-partitioned and sorted, each partition's count is
    turned into an offset, and a row's index is the offset plus its position
    in the partition.  The sorted table is checkpointed first so that the
    partition contents the positions refer to can never change.
    """
    ensure_checkpoint_dir(words.sparkSession)
    ordered = (
        words.select("word")
        .distinct()
        .repartitionByRange("word")
        .sortWithinPartitions("word")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint()
    )
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return ordered.join(F.broadcast(offsets), "_part").select(
        "word", (F.col("_off") + F.col("_pos")).cast("int").alias(out)
    )


def sparse_rows(counts: DataFrame, vocabulary: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, indices, counts``: a unit's words as sorted feature indices and counts."""
    joined = counts.join(vocabulary, "word")
    pairs = F.array_sort(F.collect_list(F.struct("feature_index", "n")))
    return joined.groupBy(*keys).agg(pairs.alias("_p")).select(
        *keys,
        F.transform("_p", lambda x: x["feature_index"]).alias("indices"),
        F.transform("_p", lambda x: x["n"]).alias("counts"),
    )


def matrix_summary(counts: DataFrame, group: str, unit: list[str]) -> DataFrame:
    """``group, units, features, cells, sparsity`` of each group's unit-by-word matrix."""
    return (
        counts.groupBy(group)
        .agg(
            F.count_distinct(*unit).alias("units"),
            F.count_distinct("word").alias("features"),
            F.count("*").alias("cells"),
        )
        .withColumn(
            "sparsity",
            F.lit(1.0) - F.col("cells").cast("double") / (F.col("units").cast("double") * F.col("features").cast("double")),
        )
    )
