"""Dictionary jobs: how much of each page, sentence or party is about each topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators import topics
from quire.operators.tokens import remove_stop_words
from quire.plans.corpus import Corpus
from quire.session import ensure_checkpoint_dir, materialize, new_work_path

SCORE_COLUMNS = ["doc_id", "unit_no", "party", "dictionary", "topic", "hits", "unmatched", "total", "prop"]


def build_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, de-duplicated topic patterns with glob and phrase flags."""
    return Corpus(spark, tables_dir).dictionary


def _unit_scores(c: Corpus, toks: DataFrame) -> DataFrame:
    lookup = topics.dictionary_lookup(toks, c.dictionary, topics=c.topics)
    return topics.with_shares(lookup)


def page_scores(c: Corpus) -> DataFrame:
    """Topic scores of every page of a manifesto with a party."""
    toks = c.page_tokens().filter(F.col("party").isNotNull())
    return _unit_scores(c, toks).select(*SCORE_COLUMNS)


def page_topic_scores(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per page and topic: hits, unmatched, total and share of the page's tokens.

    The table is written partitioned by party and read back, so later
    reports start from the written table rather than the whole lineage.
    """
    out = output_dir or new_work_path(spark, "page_topic_scores")
    scores = page_scores(Corpus(spark, tables_dir))
    scores.write.mode("overwrite").partitionBy("party").parquet(out)
    schema = "doc_id bigint, unit_no bigint, dictionary string, topic string, hits bigint, unmatched bigint, total bigint, prop double, party string"
    return spark.read.schema(schema).parquet(out).select(*SCORE_COLUMNS)


def dictionary_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page (all documents) and topic: matching tokens and the rest."""
    c = Corpus(spark, tables_dir)
    lookup = topics.dictionary_lookup(c.page_tokens(), c.dictionary, topics=c.topics)
    return topics.with_shares(lookup).select("doc_id", "unit_no", "dictionary", "topic", "hits", "unmatched")


def dictionary_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each page's non-stop-word tokens that belong to each topic."""
    c = Corpus(spark, tables_dir)
    lookup = topics.dictionary_lookup(c.page_tokens(), c.dictionary, topics=c.topics)
    return topics.with_shares(lookup).select("doc_id", "unit_no", "dictionary", "topic", "prop")


def topic_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page scores of every party and topic in one ordered table with ``position``.

    The order is dictionary, topic, party, doc_id, unit_no; ``position`` is
    computed by a global sort (range partitioning), not a single-task window.
    """
    scores = page_scores(Corpus(spark, tables_dir))
    order = ["dictionary", "topic", "party", "doc_id", "unit_no"]
    return global_position(
        scores.select("dictionary", "topic", "party", "doc_id", "unit_no", "hits", "prop"), order
    )


def global_position(df: DataFrame, order: list[str], out: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order`` (ascending, nulls first).

    Range-partition and sort, then add per-partition offsets; the sorted
    table is checkpointed so positions refer to fixed partition contents.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint()
    )
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return ordered.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.col("_off") + F.col("_pos") + 1).cast("long")
    ).drop("_part", "_pos", "_off")


def sentence_topic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sentence (compounded like pages) and topic: hits, unmatched and share."""
    c = Corpus(spark, tables_dir)
    toks = c.sentence_tokens(compound=True).filter(F.col("party").isNotNull())
    return _unit_scores(c, toks).select(
        "doc_id", "unit_no", "party", "dictionary", "topic", "hits", "unmatched", "prop"
    )


def party_topic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per party and topic: pages, pages with hits, hits, tokens, weighted and mean share."""
    scores = page_scores(Corpus(spark, tables_dir))
    return scores.groupBy("party", "dictionary", "topic").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("hits") > 0).alias("pages_with_hits"),
        F.sum("hits").alias("hits"),
        F.sum("total").alias("tokens"),
        (F.sum("hits") / F.sum("total")).alias("prop"),
        F.avg("prop").alias("mean_page_prop"),
    )


def document_topic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifesto and topic: pages, hits, tokens and the token-weighted share."""
    scores = page_scores(Corpus(spark, tables_dir))
    return scores.groupBy("doc_id", "party", "dictionary", "topic").agg(
        F.count("*").alias("pages"),
        F.sum("hits").alias("hits"),
        F.sum("total").alias("tokens"),
        (F.sum("hits") / F.sum("total")).alias("prop"),
    )


def topic_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per election year, party and topic: documents, hits, tokens and weighted share."""
    c = Corpus(spark, tables_dir)
    years = c.register.select("doc_id", "election_year").filter(F.col("election_year").isNotNull())
    scores = page_scores(c).join(years, "doc_id")
    return scores.groupBy("election_year", "party", "dictionary", "topic").agg(
        F.count_distinct("doc_id").alias("documents"),
        F.sum("hits").alias("hits"),
        F.sum("total").alias("tokens"),
        (F.sum("hits") / F.sum("total")).alias("prop"),
    )


def dictionary_entry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dictionary entry: matched tokens and words, and whether it can ever match."""
    c = Corpus(spark, tables_dir)
    toks = c.page_tokens()
    vocab_counts = toks.groupBy("word").agg(F.count("*").alias("n"))
    matches = topics.pattern_matches(vocab_counts, c.dictionary).join(vocab_counts, "word")
    per_entry = matches.groupBy("dictionary", "topic", "pattern").agg(
        F.sum("n").alias("matched_tokens"), F.count_distinct("word").alias("matched_words")
    )
    holdable = r"^([\p{L}\p{M}\p{N}_*?])+$"
    return (
        c.dictionary.join(per_entry, ["dictionary", "topic", "pattern"], "left")
        .select(
            "dictionary",
            "topic",
            "pattern",
            F.coalesce("matched_tokens", F.lit(0)).cast("long").alias("matched_tokens"),
            F.coalesce("matched_words", F.lit(0)).cast("long").alias("matched_words"),
        )
        .withColumn("never_matches", F.col("matched_tokens") == 0)
        .withColumn("can_match_token", F.col("pattern").rlike(holdable))
    )


def glob_pattern_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each glob pattern with every corpus word it matches and that word's count."""
    c = Corpus(spark, tables_dir)
    vocab_counts = c.page_tokens().groupBy("word").agg(F.count("*").alias("n"))
    globs = c.dictionary.filter("is_glob")
    matches = topics.pattern_matches(vocab_counts, globs)
    return matches.join(vocab_counts, "word").select("dictionary", "topic", "pattern", "word", "n")


def phrase_topic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic scores of every page, listed phrases found without a rewrite rule.

    A phrase is a dictionary entry of several words, such as ``net_zero`` or
    ``low-carbon``.  Reading a page from left to right, the longest phrase
    that starts at a token becomes one token, before stop words go.
    ``phrase_hits`` is the part of ``hits`` that comes from phrases.
    """
    c = Corpus(spark, tables_dir)
    listed = topics.phrases(c.dictionary)
    pages = c.page_units(compound=False).filter(F.col("party").isNotNull())
    found = pages.select("doc_id", "unit_no", "party", F.explode(topics.words_and_phrases("text", listed)).alias("word"))
    single = c.stop_lexicon.filter(~F.col("word").contains(" "))
    toks = materialize(remove_stop_words(found, single), "words_and_phrases")
    is_phrase = F.col("word").contains(" ")
    matches = topics.pattern_matches(toks.filter(~is_phrase), c.dictionary)
    matches = matches.select("dictionary", "topic", "word").unionByName(listed.select("dictionary", "topic", "word")).distinct()
    keys = ["doc_id", "unit_no", "dictionary", "topic"]
    hits = toks.join(matches, "word").groupBy(*keys).agg(F.count("*").alias("hits"), F.count_if(is_phrase).alias("phrase_hits"))
    units = toks.groupBy("doc_id", "unit_no", "party").agg(F.count("*").alias("total"))
    cells = units.crossJoin(c.dictionary.select("dictionary", "topic").distinct())
    scores = cells.join(hits, keys, "left").fillna(0, ["hits", "phrase_hits"])
    return scores.withColumn("prop", F.col("hits") / F.col("total")).select(
        "doc_id", "unit_no", "party", "dictionary", "topic", "hits", "phrase_hits", "total", "prop"
    )


def keyword_in_context(spark: SparkSession, tables_dir: str, width: int = 5) -> DataFrame:
    """Every dictionary hit on a page with the ``width`` words on each side.

    A hit is a page token, stop words removed, that matches a topic pattern
    (the tokens the page scores count); a token matching several topics gives
    one row per topic and pattern.  ``before`` and ``after`` are the
    neighbouring tokens of the page, stop words included, so an analyst can
    read what each topic word is used for.  Output: ``doc_id, unit_no,
    token_no, party, dictionary, topic, pattern, keyword, before, after``.
    """
    c = Corpus(spark, tables_dir)
    every = materialize(c.page_word_tokens().filter(F.col("party").isNotNull()), "page_words")
    toks = remove_stop_words(every, c.stop_lexicon)
    matches = topics.pattern_matches(toks, c.dictionary)
    hits = toks.join(matches, "word").select(
        "doc_id", "unit_no", "token_no", "party", "dictionary", "topic", "pattern", F.col("word").alias("keyword")
    )
    contexts = topics.keyword_contexts(hits, every, width)
    return hits.join(contexts, ["doc_id", "unit_no", "token_no"], "left").select(
        *hits.columns,
        F.coalesce("before", F.lit("")).alias("before"),
        F.coalesce("after", F.lit("")).alias("after"),
    )
