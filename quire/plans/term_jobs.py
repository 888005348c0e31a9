"""Vocabulary jobs: frequencies, TF-IDF, top lists, feature rows and sketches."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import words
from quire.operators import sketches, terms
from quire.plans.corpus import Corpus, default_pair, with_default_pair
from quire.session import materialize


def later(party_a: str, party_b: str) -> str:
    """The positive class: the party name later in code point order."""
    if party_a == party_b:
        raise ValueError("the two parties must differ")
    return max(party_a, party_b)


def label_of(party_a: str, party_b: str) -> F.Column:
    return F.when(F.col("party") == F.lit(later(party_a, party_b)), F.lit(1.0)).otherwise(F.lit(0.0))


def build_stop_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard and per-party stop lists in one de-duplicated lexicon."""
    return Corpus(spark, tables_dir).stop_lexicon.select("lexicon", "party", "word")


def default_stop_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop lexicon to use: the user's, with Spark's English list if none of it applies to every party."""
    own = build_stop_lexicon(spark, tables_dir)
    if not own.filter(F.col("party").isNull()).isEmpty():
        return own
    words = [(w.strip().lower(),) for w in StopWordsRemover.loadDefaultStopWords("english")]
    english = spark.createDataFrame(words, "word string").distinct()
    return own.unionByName(english.select(F.lit("english").alias("lexicon"), F.lit(None).cast("string").alias("party"), "word"))


def manifesto_positions(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Place every manifesto between two parties by the words it shares with each.

    A word that only the first party (in code point order) uses counts -1,
    one that only the second uses counts 1, others lie between by the word's
    share of each party's tokens.  ``position`` is the mean over the tokens
    of a manifesto that either party uses, or null if there are none.
    """
    c = Corpus(spark, tables_dir)
    a, b = sorted((party_a, party_b) if party_a and party_b else default_pair(c))
    tokens = c.page_word_tokens().join(c.stop_lexicon.select("word").distinct(), "word", "left_anti")
    counts = materialize(tokens.groupBy("doc_id", "party", "word").agg(F.count("*").alias("n")), "document_words")
    of = lambda party: F.coalesce(F.sum(F.when(F.col("party") == party, F.col("n"))), F.lit(0))
    total = counts.agg(of(a).alias("a"), of(b).alias("b")).collect()[0]
    words = counts.groupBy("word").agg((of(a) / max(total["a"], 1)).alias("a"), (of(b) / max(total["b"], 1)).alias("b"))
    score = words.filter("a + b > 0").select("word", ((F.col("b") - F.col("a")) / (F.col("b") + F.col("a"))).alias("score"))
    scored = F.sum(F.when(F.col("score").isNotNull(), F.col("n")))
    return counts.join(score, "word", "left").groupBy("doc_id", "party").agg(
        F.sum("n").alias("tokens"),
        F.coalesce(scored, F.lit(0)).alias("scored"),
        (F.sum(F.col("n") * F.col("score")) / scored).alias("position"),
    )


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in each party's pages (stop words removed)."""
    toks = Corpus(spark, tables_dir).page_tokens(stored=False).filter(F.col("party").isNotNull())
    return terms.term_counts(toks, ["party"])


def unit_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in each page of every manifesto."""
    return terms.term_counts(Corpus(spark, tables_dir).page_tokens(stored=False), ["doc_id", "unit_no"])


def document_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sparse row per page over the vocabulary indexed in code point order."""
    counts = materialize(unit_term_counts(spark, tables_dir), "page_counts")
    vocab = terms.index_words(counts)
    n_features = vocab.select(F.count("*")).scalar()
    rows = terms.sparse_rows(counts, vocab, ["doc_id", "unit_no"])
    return rows.select(
        "doc_id", "unit_no", n_features.alias("n_features"), F.col("indices").cast("array<int>"), "counts"
    )


def sentence_tf_idf(c: Corpus, parties: list[str], toks: DataFrame | None = None) -> DataFrame:
    toks = toks if toks is not None else c.sentence_tokens(parties=parties)
    toks = toks.filter(F.col("party").isNotNull())
    return terms.tf_idf(terms.term_counts(toks, ["party"]), "party")


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinctiveness of each word for each party, a party being one document."""
    toks = Corpus(spark, tables_dir).sentence_tokens(stored=False).filter(F.col("party").isNotNull())
    return terms.tf_idf(materialize(terms.term_counts(toks, ["party"]), "party_counts"), "party")


def top_words(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """Each party's ``k`` most frequent page words, ties at the cut kept."""
    return terms.top_k(word_frequencies(spark, tables_dir), "party", "n", k).select("party", "word", "n", "rank")


def top_terms(scores: DataFrame, k: int = 50) -> DataFrame:
    return terms.top_k(scores, "party", "tf_idf", k, digits=9).select("party", "word", "tf_idf", "rank")


def top_terms_per_group(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Each party's ``k`` highest TF-IDF sentence words, ties at the cut kept."""
    return top_terms(tf_idf(spark, tables_dir), k)


def vocabulary(c: Corpus, party_a: str, party_b: str, k: int = 50, toks: DataFrame | None = None) -> DataFrame:
    """``word, feature_index``: the merged top-``k`` TF-IDF words of two parties."""
    chosen = top_terms(sentence_tf_idf(c, [party_a, party_b], toks), k).select("word").distinct()
    return chosen.withColumn("feature_index", (F.row_number().over(Window.orderBy("word")) - 1).cast("int"))


@with_default_pair
def predictor_vocabulary(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None, k: int = 50) -> DataFrame:
    """The indexed predictor list of the term classifier."""
    return vocabulary(Corpus(spark, tables_dir), party_a, party_b, k)


def feature_rows(c: Corpus, party_a: str, party_b: str, vocab: DataFrame, toks: DataFrame | None = None) -> DataFrame:
    """Every sentence of the two parties with a token: ``indices``/``counts`` of predictors."""
    toks = toks if toks is not None else c.sentence_tokens(parties=[party_a, party_b])
    tagged = toks.join(vocab, "word", "left")
    grouped = tagged.groupBy("doc_id", "unit_no", "party").agg(F.collect_list("feature_index").alias("_f"))
    indices = F.array_sort(F.array_distinct("_f"))
    return (
        grouped.withColumn("indices", indices)
        .withColumn("counts", F.transform("indices", lambda i: F.size(F.filter("_f", lambda x: x == i)).cast("long")))
        .select("doc_id", "unit_no", "party", label_of(party_a, party_b).alias("label"), "indices", "counts")
    )


@with_default_pair
def select_features(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Sentence predictor counts of two parties, sentences without predictors kept."""
    c = Corpus(spark, tables_dir)
    rows = feature_rows(c, party_a, party_b, vocabulary(c, party_a, party_b))
    return rows.select("doc_id", "unit_no", "label", "indices", "counts")


@with_default_pair
def preview_features(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the term design table by ``(doc_id, unit_no)``."""
    rows = select_features(spark, tables_dir, party_a, party_b)
    first = rows.orderBy("doc_id", "unit_no").limit(n)
    pos = F.row_number().over(Window.orderBy("doc_id", "unit_no")).cast("int")
    return first.select(pos.alias("position"), "doc_id", "unit_no", "label", "indices", "counts")


@with_default_pair
def term_model_input(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """The term design table in long form: one row per sentence and predictor, zeros included."""
    c = Corpus(spark, tables_dir)
    vocab = vocabulary(c, party_a, party_b)
    words = [r["word"] for r in vocab.orderBy("feature_index").collect()]
    rows = feature_rows(c, party_a, party_b, vocab)
    word_arr = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")

    def cell(i):
        pos = F.array_position("indices", i)
        n = F.when(pos > 0, F.element_at("counts", pos.cast("int"))).otherwise(F.lit(0).cast("long"))
        return F.struct(i.cast("int").alias("feature_index"), F.element_at(word_arr, (i + 1).cast("int")).alias("word"), n.alias("n"))

    cells = F.transform(F.sequence(F.lit(0), F.lit(len(words) - 1)), cell) if words else F.array()
    return rows.select("doc_id", "unit_no", "label", F.explode(cells).alias("c")).select(
        "doc_id", "unit_no", "label", "c.feature_index", "c.word", "c.n"
    )


@with_default_pair
def class_balance(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Sentences per party among the term model's sentences, and their share."""
    toks = Corpus(spark, tables_dir).sentence_tokens(parties=[party_a, party_b])
    sentences = toks.select("doc_id", "unit_no", "party").distinct()
    counts = sentences.groupBy("party").agg(F.count("*").alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.withColumn("share", F.col("n") / total)


def matrix_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and sparsity of each party's page-by-word count matrix."""
    c = Corpus(spark, tables_dir)
    counts = terms.term_counts(c.page_tokens(stored=False).filter(F.col("party").isNotNull()), ["party", "doc_id", "unit_no"])
    return terms.matrix_summary(counts, "party", ["doc_id", "unit_no"])


def ranked_term_report(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Top TF-IDF words per party ordered for display by their median score over parties."""
    top = top_terms_per_group(spark, tables_dir, k)
    med = top.groupBy("word").agg(F.median("tf_idf").alias("median_score"))
    w = Window.partitionBy("party").orderBy(F.col("median_score").desc(), F.col("word"))
    return top.join(med, "word").select(
        "party", "word", "tf_idf", "median_score", F.row_number().over(w).cast("long").alias("position")
    )


@with_default_pair
def separation_check(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Predictor words used by one party only, which make the term model diverge."""
    c = Corpus(spark, tables_dir)
    vocab = vocabulary(c, party_a, party_b)
    rows = feature_rows(c, party_a, party_b, vocab)
    per = rows.select("party", F.explode("indices").alias("feature_index")).groupBy("feature_index").agg(
        F.count_if(F.col("party") == party_a).alias("sentences_a"),
        F.count_if(F.col("party") == party_b).alias("sentences_b"),
    )
    out = vocab.join(per, "feature_index", "left").select(
        "word",
        F.coalesce("sentences_a", F.lit(0)).cast("long").alias("sentences_a"),
        F.coalesce("sentences_b", F.lit(0)).cast("long").alias("sentences_b"),
    )
    return out.withColumn("separating", (F.col("sentences_a") == 0) | (F.col("sentences_b") == 0))


def tf_idf_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of page words with each manifesto as one document."""
    counts = terms.term_counts(Corpus(spark, tables_dir).page_tokens(stored=False), ["doc_id"])
    return terms.tf_idf(materialize(counts, "document_counts"), "doc_id")


def distinct_words_per_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tokens, vocabulary size, documents and once-used words of each party."""
    toks = Corpus(spark, tables_dir).page_tokens().filter(F.col("party").isNotNull())
    per_word = toks.groupBy("party", "word").agg(F.count("*").alias("n"))
    words = per_word.groupBy("party").agg(
        F.sum("n").alias("tokens"), F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("hapax")
    )
    docs = toks.groupBy("party").agg(F.count_distinct("doc_id").alias("documents"))
    return words.join(docs, "party").select("party", "tokens", "words", "documents", "hapax")


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each party's vocabulary size (relative error ``rsd``)."""
    toks = Corpus(spark, tables_dir).page_tokens(stored=False).filter(F.col("party").isNotNull())
    return toks.groupBy("party").agg(
        F.count("*").alias("tokens"), F.approx_count_distinct("word", rsd).alias("words_estimate")
    )


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Words with at least 1/k of all page tokens, from a bounded-memory summary."""
    return sketches.frequent_words(Corpus(spark, tables_dir).page_tokens(stored=False), k)


def sentence_length_quantiles(
    spark: SparkSession, tables_dir: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of tokens per sentence (stop words included), per party."""
    units = Corpus(spark, tables_dir).sentence_units().filter(F.col("party").isNotNull())
    length = F.nullif(F.size(words("text")).cast("long"), F.lit(0).cast("long"))
    per = units.select("party", length.alias("length")).groupBy("party").agg(
        F.count("length").alias("sentences"), F.percentile_approx("length", list(qs), accuracy).alias("_q")
    ).filter("sentences > 0")
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_q").alias("v"))
    return per.select("party", "sentences", F.explode(pairs).alias("p")).select(
        "party", F.col("p.q").alias("q"), "sentences", F.col("p.v").cast("long").alias("length_q")
    )
