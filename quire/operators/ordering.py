"""Positions and running totals inside very large groups.

A window partitioned by document alone sends every row of a document to one
task; one manifesto may hold a large share of all lines, so that task would
dominate the job.  :func:`running_sum` splits each group into fixed-size
blocks of the ordering key: a running sum and a total are computed inside
each block, the block totals are turned into block offsets by a window over
the much smaller block table, and the offsets are added back.  No task ever
sees more than one block of one group plus the block table of that group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 14


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    block_on: str,
    order: Sequence[str],
    value: Column,
    out: str,
    total: str | None = None,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` within ``keys`` in ``order``.

    ``block_on`` is a non-negative integer column that is the leading ordering
    column (rows of one block are contiguous in the order).  When ``total`` is
    given, the group-wide sum is added under that name as well.

    The running sum inside each block and the block total are windows
    partitioned by ``(keys, block)``; the small table of block totals is
    turned into offsets, and the offsets are joined back.  Spark computes the
    input twice, the second time with only the key, order and value columns,
    so callers store an input that is costly to compute.
    """
    keys = list(keys)
    d = df.withColumn("_rs_blk", F.floor(F.col(block_on) / F.lit(block_size))).withColumn(
        "_rs_v", value.cast("long")
    )
    in_block = Window.partitionBy(*keys, "_rs_blk")
    within = d.withColumn(
        "_rs_in", F.sum("_rs_v").over(in_block.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_rs_bt", F.sum("_rs_v").over(in_block))
    blocks = within.groupBy(*keys, "_rs_blk").agg(F.max("_rs_bt").alias("_rs_bt"))
    before = Window.partitionBy(*keys).orderBy("_rs_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_rs_off", F.coalesce(F.sum("_rs_bt").over(before), F.lit(0).cast("long")))
    if total:
        blocks = blocks.withColumn(total, F.sum("_rs_bt").over(Window.partitionBy(*keys)))
    return (
        within.join(blocks.drop("_rs_bt"), [*keys, "_rs_blk"])
        .withColumn(out, F.col("_rs_off") + F.col("_rs_in"))
        .drop("_rs_blk", "_rs_v", "_rs_off", "_rs_in", "_rs_bt")
    )


def line_positions(lines: DataFrame, doc: str = "doc_id", line: str = "line_no") -> DataFrame:
    """Add ``line_idx`` (1-based position without gaps) and ``n_lines`` per document."""
    return running_sum(lines, [doc], line, [line], F.lit(1), "line_idx", total="n_lines")
