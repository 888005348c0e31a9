"""Results per manifesto kept up to date while manifesto lines stream in.

Every micro-batch is added to a restartable line table, and the manifestos
it touches are evaluated again from all their current lines, because one new
line or page marker can renumber every later page and complete a phrase that
began on the line before.  The new rows are appended to the result table
under the batch id; a manifesto's rows of its newest batch are its current
ones.  Nothing written earlier is changed, so a batch that is repeated after
a restart does no harm.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.lines import latest_versions
from quire.operators.upsert import LineTable
from quire.plans.corpus import Corpus
from quire.plans.topic_jobs import SCORE_COLUMNS, page_scores
from quire.session import materialize, new_work_path
from quire.sources.tables import table_path
from quire.streaming.lines import stream_source


def newest_rows(results: DataFrame) -> DataFrame:
    """The rows that each manifesto got when it was last evaluated."""
    newest = results.groupBy("doc_id").agg(F.max("scored").alias("scored"))
    return results.join(newest, ["doc_id", "scored"]).filter("party is not null").drop("scored")


def stream_manifesto_results(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    evaluate: Callable[[Corpus], DataFrame],
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of ``evaluate`` for every manifesto after streaming the whole source.

    ``evaluate`` gets the current lines of some manifestos as a
    :class:`Corpus` and returns rows with ``doc_id`` and a ``party`` that is
    never null.  The latest version of a line counts; if it is blank, the
    line adds nothing.  Calling this again with the same ``output_dir``
    resumes from the checkpoint.
    """
    table = LineTable(spark, f"{output_dir}/lines")

    def update(batch: DataFrame, batch_id: int) -> None:
        table.apply(f"{batch_id:012d}", latest_versions(batch))
        changed = materialize(batch.select("doc_id").distinct(), "changed_manifestos")
        current = table.current().join(changed, "doc_id", "left_semi")
        rows = evaluate(Corpus(spark, tables_dir, text_lines=current))
        # a row without a party tells that the manifesto was evaluated, even if nothing of it is left
        rows = rows.unionByName(changed, allowMissingColumns=True)
        scored = F.struct(F.lit(batch_id).cast("long").alias("batch"), F.lit(time.time_ns()).alias("at"))
        rows.withColumn("scored", scored).write.mode("append").parquet(f"{output_dir}/scores")

    rows = stream_source(spark, source or table_path(tables_dir, "manifesto_lines"), max_files_per_trigger)
    query = (
        rows.writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return newest_rows(spark.read.parquet(f"{output_dir}/scores"))


def stream_page_topic_scores(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Page topic scores after streaming the whole source, equal to scoring it at once."""
    out = output_dir or new_work_path(spark, "stream_page_topic_scores")
    return stream_manifesto_results(spark, tables_dir, out, page_scores, source, max_files_per_trigger).select(*SCORE_COLUMNS)
