"""The manifesto pipeline, stage by stage, over one folder of input tables.

``Corpus(spark, tables_dir)`` exposes every stage as a DataFrame built from
the stages before it, in the order that fixes the semantics: split, lower-case,
clean, repair, compound, trim, number, tokenise, remove stop words.  Sentence
splitting needs case and punctuation, so it runs on the original text;
cleaning deletes '_', so compounding comes after it.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import clean, is_blank, trim_white_space
from quire.operators import documents, lines, register, rewrite, tokens, topics
from quire.session import materialize
from quire.sources.tables import Tables


class Corpus:
    """Stages of the manifesto pipeline for the tables in ``tables_dir``.

    ``text_lines`` (``doc_id, line_no, text``) and ``word_vectors`` (``word,
    vector``) take the place of the tables of loaded lines and vectors, for
    example when both were read from text files.  ``register`` takes the place
    of the normalised register of manifestos.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        text_lines: DataFrame | None = None,
        word_vectors: DataFrame | None = None,
        register: DataFrame | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.tables = Tables(spark, tables_dir)
        self.text_lines = text_lines
        self._word_vectors = word_vectors
        self._register = register
        self._sentence_tokens: dict = {}
        self._large_lines: dict = {}

    # -- inputs -----------------------------------------------------------
    @cached_property
    def register(self) -> DataFrame:
        return self._register if self._register is not None else register.normalise_register(self.tables.manifestos)

    @cached_property
    def word_vectors(self) -> DataFrame:
        return self._word_vectors if self._word_vectors is not None else self.tables.word_vectors

    @cached_property
    def repair_rules(self) -> rewrite.RuleSet:
        return rewrite.load_rules(self.tables.rewrite_rules, "repair")

    @cached_property
    def compound_rules(self) -> rewrite.RuleSet:
        return rewrite.load_rules(self.tables.rewrite_rules, "compound")

    @cached_property
    def stop_lexicon(self) -> DataFrame:
        return tokens.build_stop_lexicon(self.tables.stop_lists)

    @cached_property
    def dictionary(self) -> DataFrame:
        return topics.build_dictionary(self.tables.topic_terms)

    @cached_property
    def topics(self) -> topics.Topics:
        return topics.load_topics(self.dictionary)

    # -- lines and documents ------------------------------------------------
    def current_lines(self, parties: list[str] | None = None, large: bool | None = None) -> DataFrame:
        """Current usable lines of registered manifestos (of the listed parties) with their party.

        ``large`` picks the manifestos too large for one row, or all others.
        """
        chosen = self.register.select("doc_id", "party")
        if parties is not None:
            chosen = chosen.filter(F.col("party").isin(parties))
        raw = self.text_lines if self.text_lines is not None else self.tables.manifesto_lines
        if large is not None and self.large_documents is not None:
            raw = raw.join(F.broadcast(self.large_documents), "doc_id", "left_semi" if large else "left_anti")
        if self.text_lines is not None:
            cur = lines.with_first_field(raw).filter(~is_blank("text"))
        else:
            if parties is not None:
                raw = raw.join(chosen, "doc_id", "left_semi")
            latest = lines.latest_by_document if large is False else lines.latest_versions
            cur = lines.current_lines(raw, self.tables.manifestos, latest)
        return cur.join(chosen, "doc_id")

    @cached_property
    def large_documents(self) -> DataFrame | None:
        """Ids of the manifestos that are cut line by line, a short list; None if there are none."""
        raw = self.text_lines if self.text_lines is not None else self.tables.manifesto_lines
        large = materialize(documents.large_documents(raw), "large_documents")
        return None if large.isEmpty() else large

    def _cut(
        self,
        of_texts: Callable[[DataFrame], DataFrame],
        of_lines: Callable[[DataFrame], DataFrame],
        parties: list[str] | None = None,
    ) -> DataFrame:
        """Pieces of all documents: most are cut as whole texts, large ones line by line."""
        pieces = of_texts(documents.assemble_documents(self.current_lines(parties, large=False)))
        if self.large_documents is None:
            return pieces
        key = None if parties is None else tuple(sorted(set(parties)))
        if key not in self._large_lines:
            own = self.current_lines(parties, large=True).select("doc_id", "line_no", "party", "text")
            self._large_lines[key] = materialize(documents.positioned_lines(own), "large_document_lines")
        return pieces.unionByName(of_lines(self._large_lines[key]))

    def documents(self) -> DataFrame:
        return documents.assemble_documents(self.current_lines())

    # -- pages -----------------------------------------------------------------
    def pages(self) -> DataFrame:
        return self._cut(documents.pages_of_texts, documents.split_pages)

    def cleaned_pages(self) -> DataFrame:
        return self.pages().withColumn("text", clean("text"))

    def repaired_pages(self) -> DataFrame:
        return rewrite.apply_rules(self.cleaned_pages(), self.repair_rules)

    def compounded_pages(self) -> DataFrame:
        return rewrite.apply_rules(self.repaired_pages(), self.compound_rules)

    def trimmed_pages(self) -> DataFrame:
        return self.compounded_pages().withColumn("text", trim_white_space("text"))

    def page_units(self, compound: bool = True) -> DataFrame:
        """Non-empty pages with ``unit_no`` (gaps kept) and ``unit_id``."""
        pages = self.trimmed_pages() if compound else self.repaired_pages().withColumn("text", trim_white_space("text"))
        return number_units(pages, "page_no")

    def page_word_tokens(self) -> DataFrame:
        return tokens.tokenize(self.page_units())

    @cached_property
    def _stored_page_tokens(self) -> DataFrame:
        return materialize(self.page_tokens(stored=False), "page_tokens")

    def page_tokens(self, stored: bool = True) -> DataFrame:
        """Page tokens without stop words: ``doc_id, unit_no, token_no, party, word``.

        They are written once per job, for jobs that read them several times;
        a job that reads them once passes ``stored=False``.
        """
        if stored:
            return self._stored_page_tokens
        return tokens.remove_stop_words(self.page_word_tokens(), self.stop_lexicon)

    # -- sentences -------------------------------------------------------------
    def sentences(self, parties: list[str] | None = None) -> DataFrame:
        """Sentences of all documents, or only of those of the listed parties."""
        return self._cut(documents.sentences_of_texts, documents.split_sentences, parties)

    def sentence_units(self, compound: bool = False, parties: list[str] | None = None) -> DataFrame:
        """Cleaned, rewritten, trimmed, non-empty sentences (``unit_no = sentence_no``)."""
        s = self.sentences(parties)
        s = rewrite.apply_rules(s.withColumn("text", clean("text")), self.repair_rules)
        if compound:
            s = rewrite.apply_rules(s, self.compound_rules)
        s = s.withColumn("text", trim_white_space("text"))
        return number_units(s, "sentence_no")

    def sentence_word_tokens(self, parties: list[str] | None = None, compound: bool = False) -> DataFrame:
        return tokens.tokenize(self.sentence_units(compound, parties))

    def sentence_tokens(self, parties: list[str] | None = None, compound: bool = False, stored: bool = True) -> DataFrame:
        """Sentence tokens without stop words, written once per job and choice of parties if ``stored``."""
        toks = tokens.remove_stop_words(self.sentence_word_tokens(parties, compound), self.stop_lexicon)
        if not stored:
            return toks
        key = (tuple(parties) if parties is not None else None, compound)
        if key not in self._sentence_tokens:
            self._sentence_tokens[key] = materialize(toks, "sentence_tokens")
        return self._sentence_tokens[key]


def default_pair(c: Corpus) -> tuple[str, str]:
    """The two parties with the most registered manifestos (ties by name).

    Two-party jobs compare these when no parties are named.
    """
    top = (
        c.register.filter(F.col("party").isNotNull())
        .groupBy("party")
        .count()
        .orderBy(F.col("count").desc(), F.col("party"))
        .limit(2)
        .collect()
    )
    if len(top) < 2:
        raise ValueError("the register names fewer than two parties")
    return top[0]["party"], top[1]["party"]


def with_default_pair(job):
    """Let a two-party job be called without naming the parties (see :func:`default_pair`)."""

    @functools.wraps(job)
    def run(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None, *args, **kwargs):
        if party_a is None or party_b is None:
            a, b = default_pair(Corpus(spark, tables_dir))
            party_a, party_b = party_a or a, party_b or (b if (party_a or a) != b else a)
        return job(spark, tables_dir, party_a, party_b, *args, **kwargs)

    return run


def number_units(units: DataFrame, position: str) -> DataFrame:
    """Keep non-empty units; ``unit_no`` is the position assigned before empties left.

    Spark would move a filter on the text before the steps that rewrite it and
    run all of them twice, so empty texts leave as empty arrays.
    """
    unit_id = F.when(
        F.col("party").isNotNull(), F.concat_ws("_", "party", F.col("doc_id").cast("string"), F.col(position).cast("string"))
    )
    text = F.explode(F.filter(F.array("text"), lambda t: t != ""))
    return units.select("doc_id", F.col(position).cast("long").alias("unit_no"), "party", unit_id.alias("unit_id"), text.alias("text"))
