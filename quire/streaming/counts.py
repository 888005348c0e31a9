"""Running counts per party over streamed lines, corrected when a line is sent again.

The current lines of a manifesto form one text, so that words are repaired
and phrases joined over line ends too.  A micro-batch therefore counts the
manifestos it touches again, and a party's counts are the sum of the newest
counts of its manifestos (see :mod:`quire.streaming.page_scores`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import terms
from quire.plans.corpus import Corpus
from quire.plans.topic_jobs import page_scores
from quire.session import new_work_path
from quire.streaming.page_scores import stream_manifesto_results


def _word_counts(c: Corpus) -> DataFrame:
    words = c.page_tokens(stored=False).filter("party is not null")
    return terms.term_counts(words, ["doc_id", "party"])


def _topic_counts(c: Corpus) -> DataFrame:
    return page_scores(c).groupBy("doc_id", "party", "dictionary", "topic").agg(
        F.sum("hits").alias("hits"), F.sum("total").alias("tokens")
    )


def stream_word_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Page words per party after streaming the whole source, stop words left out."""
    out = output_dir or new_work_path(spark, "stream_word_counts")
    counts = stream_manifesto_results(spark, tables_dir, out, _word_counts, source, max_files_per_trigger)
    return counts.groupBy("party", "word").agg(F.sum("n").alias("n"))


def stream_topic_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Dictionary hits, tokens and topic share per party after streaming the whole source."""
    out = output_dir or new_work_path(spark, "stream_topic_counts")
    counts = stream_manifesto_results(spark, tables_dir, out, _topic_counts, source, max_files_per_trigger)
    return counts.groupBy("party", "dictionary", "topic").agg(
        F.sum("hits").alias("hits"), F.sum("tokens").alias("tokens"), (F.sum("hits") / F.sum("tokens")).alias("prop")
    )
