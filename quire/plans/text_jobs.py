"""Jobs exposing each text stage: pages, sentences, cleaning, rules, tokens, labels."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators import rewrite
from quire.plans.corpus import Corpus, default_pair, with_default_pair

PAGE_COLUMNS = ["doc_id", "page_no", "party", "text"]
TOKEN_COLUMNS = ["doc_id", "unit_no", "token_no", "party", "word"]


def split_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of every manifesto, cut at page-break markers and lower-cased."""
    return Corpus(spark, tables_dir).pages().select(*PAGE_COLUMNS)


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of every manifesto, cut at punctuation and capitals, lower-cased."""
    return Corpus(spark, tables_dir).sentences().select("doc_id", "sentence_no", "party", "text")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages without punctuation (hyphens kept), ASCII digits or space-hyphen pairs."""
    return Corpus(spark, tables_dir).cleaned_pages().select(*PAGE_COLUMNS)


def repair_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned pages with run-together words split by the ordered repair rules."""
    return Corpus(spark, tables_dir).repaired_pages().select(*PAGE_COLUMNS)


def compound_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired pages with listed phrases joined by '_' into single tokens."""
    return Corpus(spark, tables_dir).compounded_pages().select(*PAGE_COLUMNS)


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewritten pages with leading and trailing white space removed (empty pages kept)."""
    return Corpus(spark, tables_dir).trimmed_pages().select(*PAGE_COLUMNS)


def number_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty pages with their original page position and a ``party_doc_page`` id."""
    return Corpus(spark, tables_dir).page_units().select("doc_id", "unit_no", "party", "unit_id", "text")


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word token of every page."""
    return Corpus(spark, tables_dir).page_word_tokens().select(*TOKEN_COLUMNS)


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page tokens without the shared and party-specific stop words."""
    return Corpus(spark, tables_dir).page_tokens(stored=False).select(*TOKEN_COLUMNS)


def party_sentence_units(c: Corpus, party_names: list[str]) -> DataFrame:
    """Sentence units (no compounding) of the listed parties, in one pass over their lines."""
    return c.sentence_units(compound=False, parties=party_names).select("party", "doc_id", "unit_no", "unit_id", "text")


def combine_corpora(spark: SparkSession, tables_dir: str, party_names: list[str] | None = None) -> DataFrame:
    """Labelled sentence units of the listed parties (default: the two largest) in one table."""
    c = Corpus(spark, tables_dir)
    return party_sentence_units(c, list(party_names) if party_names is not None else list(default_pair(c)))


@with_default_pair
def label_by_pattern(
    spark: SparkSession,
    tables_dir: str,
    party_a: str | None = None,
    party_b: str | None = None,
    pattern: str | None = None,
    label_a: str | None = None,
    label_b: str | None = None,
) -> DataFrame:
    """Label each sentence of two parties by a regular expression on its id."""
    units = party_sentence_units(Corpus(spark, tables_dir), [party_a, party_b])
    return label_units(units, pattern if pattern is not None else f"^{party_a}_", label_a or party_a, label_b or party_b)


def label_units(units: DataFrame, pattern: str, label_a: str, label_b: str) -> DataFrame:
    """``label`` first: ``label_a`` where ``unit_id`` contains a match of ``pattern``."""
    label = F.when(F.coalesce(F.col("unit_id").rlike(pattern), F.lit(False)), F.lit(label_a)).otherwise(F.lit(label_b))
    return units.select(label.alias("label"), "doc_id", "unit_no", "unit_id")


def encode_label_column(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_index`` (position among sorted distinct labels) and ``n_levels``."""
    levels = df.select(label).distinct()
    levels = levels.withColumn("label_index", (F.row_number().over(Window.orderBy(label)) - 1).cast("double"))
    n_levels = levels.select(F.count("*").cast("int")).scalar()
    return df.join(F.broadcast(levels), label).withColumn("n_levels", n_levels)


@with_default_pair
def encode_labels(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Numeric classes for the pattern labels, levels in code point order."""
    labelled = label_by_pattern(spark, tables_dir, party_a, party_b)
    return encode_label_column(labelled).select("doc_id", "unit_no", "label", "label_index", "n_levels")


def rewrite_rule_firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each rule rewrote page text, counted as the text stood when it ran."""
    c = Corpus(spark, tables_dir)
    fired = rewrite.rule_firings(c.cleaned_pages(), [c.repair_rules, c.compound_rules])
    per_rule = fired.groupBy("rule_id").agg(
        F.sum("replacements").alias("replacements"), F.count_if(F.col("replacements") > 0).alias("pages_changed")
    )
    rules = c.tables.rewrite_rules.select("rule_id", "stage", "corpus", "rule_no")
    return rules.join(per_rule, "rule_id", "left").select(
        "rule_id",
        "stage",
        "corpus",
        "rule_no",
        F.coalesce("replacements", F.lit(0)).cast("long").alias("replacements"),
        F.coalesce("pages_changed", F.lit(0)).cast("long").alias("pages_changed"),
    )
