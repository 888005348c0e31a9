"""Streaming ingestion: keep the current version of every line as rows arrive.

Rows are read as a file stream with a declared schema.  Unusable rows
(unregistered manifesto, blank first field) are dropped.  The latest version
of each line within a micro-batch is added to a restartable
:class:`~quire.operators.upsert.LineTable` under the batch id.  That table
picks the latest version over all batches, so the stream itself keeps no
state, late rows need no watermark, and replays after a restart are harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quire.functions.text import first_field, is_blank
from quire.operators.lines import latest_versions
from quire.operators.upsert import LineTable
from quire.session import new_work_path
from quire.sources.tables import MANIFESTO_LINES, Tables, conform, table_path


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of raw line rows from a Parquet folder or single file."""
    stored = spark.read.parquet(path).schema
    conform(spark.createDataFrame([], stored), MANIFESTO_LINES, "manifesto_lines")
    reader = spark.readStream.schema(stored)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        base, name = os.path.split(path.rstrip("/"))
        reader = reader.option("basePath", base)
        path = f"{base}/{name[:-1]}[{name[-1]}]"
    return conform(reader.parquet(path), MANIFESTO_LINES, "manifesto_lines")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def usable_stream(raw: DataFrame, register: DataFrame) -> DataFrame:
    """Rows of registered manifestos whose first tab field has text (text cut to it)."""
    rows = raw.withColumn("text", first_field("text")).filter(~is_blank("text"))
    return rows.join(register.select("doc_id"), "doc_id", "left_semi")


def run_line_stream(
    spark: SparkSession,
    source: str,
    register: DataFrame,
    output_dir: str,
    max_files_per_trigger: int | None = None,
) -> LineTable:
    """Process everything available at ``source`` and return the current-line table.

    Calling it again with the same ``output_dir`` resumes from the checkpoint.
    """
    table = LineTable(spark, f"{output_dir}/table")
    rows = usable_stream(stream_source(spark, source, max_files_per_trigger), register)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply(f"{batch_id:012d}", latest_versions(batch))

    query = (
        rows.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def stream_manifesto_lines(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current version of every line after streaming the whole source."""
    out = output_dir or new_work_path(spark, "stream_manifesto_lines")
    reg = Tables(spark, tables_dir).manifestos
    src = source or table_path(tables_dir, "manifesto_lines")
    return run_line_stream(spark, src, reg, out, max_files_per_trigger).current()
