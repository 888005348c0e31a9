"""Classifier jobs: term-count and mean-vector logistic models of two parties."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import models, vectors
from quire.plans.corpus import Corpus, with_default_pair
from quire.plans.term_jobs import label_of, later, vocabulary
from quire.plans.text_jobs import party_sentence_units
from quire.session import ensure_checkpoint_dir, new_work_path
from quire.sources.tables import Tables
from quire.sources.text_files import read_text_lines, read_word_vectors

DIM = 200


def levels_of(party_a: str, party_b: str) -> list[str]:
    return [min(party_a, party_b), later(party_a, party_b)]


# -- term model ------------------------------------------------------------------

def predictor_counts(toks: DataFrame, names: list[str], party_a: str, party_b: str) -> DataFrame:
    """Every sentence with a token and its sparse vector ``x`` of predictor counts, in the order of ``names``."""
    words = toks.groupBy("doc_id", "unit_no", "party").agg(F.collect_list("word").alias("words"))
    if names:
        counter = CountVectorizerModel.from_vocabulary(names, inputCol="words", outputCol="x")
        counted = counter.transform(words)
    else:
        counted = words.withColumn("x", array_to_vector(F.array().cast("array<double>")))
    return counted.select("doc_id", "unit_no", "party", label_of(party_a, party_b).alias("label"), "x")


def term_design(c: Corpus, party_a: str, party_b: str) -> tuple[DataFrame, list[str], bool]:
    """Sentence rows with sparse predictor counts ``x``, the predictor names, and
    whether some predictor is used by one party only (separation)."""
    ensure_checkpoint_dir(c.spark)
    toks = c.sentence_tokens(parties=[party_a, party_b])
    vocab = vocabulary(c, party_a, party_b, toks=toks).checkpoint()
    names = [r["word"] for r in vocab.orderBy("feature_index").collect()]
    design = predictor_counts(toks, names, party_a, party_b).checkpoint()
    parties = toks.join(vocab, "word").groupBy("word").agg(F.count_distinct("party").alias("parties"))
    return design, names, not parties.filter("parties < 2").isEmpty()


def fit_term_model(c: Corpus, party_a: str, party_b: str, model_dir: str | None = None):
    design, names, separated = term_design(c, party_a, party_b)
    fit = models.fit_logit(design, names, levels_of(party_a, party_b))
    fit.converged = fit.converged and not separated
    fit.extra["separated"] = separated
    if model_dir:
        fit.save(c.spark, model_dir)
    return fit, design


@with_default_pair
def fit_term_classifier(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Fitted positive-party probability of every term-model sentence, with convergence."""
    c = Corpus(spark, tables_dir)
    fit, design = fit_term_model(c, party_a, party_b, model_dir or new_work_path(spark, "term_model"))
    return fit.predict(design).select(
        "doc_id", "unit_no", "label", "probability", F.lit(fit.converged).alias("converged")
    )


def _labelled(pred: DataFrame, party_a: str, party_b: str, threshold: float = 0.5) -> DataFrame:
    lo, hi = levels_of(party_a, party_b)
    return pred.select(
        "doc_id",
        "unit_no",
        F.when(F.col("label") == 1.0, F.lit(hi)).otherwise(F.lit(lo)).alias("actual"),
        F.when(F.col("probability") > threshold, F.lit(hi)).otherwise(F.lit(lo)).alias("predicted"),
    )


@with_default_pair
def predict_label(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Predicted and actual party of every term-model sentence (threshold 0.5)."""
    return _labelled(fit_term_classifier(spark, tables_dir, party_a, party_b), party_a, party_b)


@with_default_pair
def confusion_matrix(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Term model predicted-by-actual counts, all four cells present."""
    pred = fit_term_classifier(spark, tables_dir, party_a, party_b)
    return models.confusion(pred, levels_of(party_a, party_b))


@with_default_pair
def accuracy(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """In-sample share of term-model sentences predicted correctly."""
    labelled = predict_label(spark, tables_dir, party_a, party_b)
    return labelled.agg(
        F.count("*").alias("n"), F.count_if(F.col("predicted") == F.col("actual")).alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("n"))


@with_default_pair
def term_model_evaluation(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Confusion counts and accuracy of the term model; predictions and fit facts written."""
    out = output_dir or new_work_path(spark, "term_model_evaluation")
    c = Corpus(spark, tables_dir)
    fit, design = fit_term_model(c, party_a, party_b, f"{out}/model")
    pred = fit.predict(design).select("doc_id", "unit_no", "label", "probability")
    pred.write.mode("overwrite").parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    spark.createDataFrame([(fit.converged, fit.iterations)], "converged boolean, iterations int").write.mode(
        "overwrite"
    ).parquet(f"{out}/fit")
    return models.with_accuracy(models.confusion(pred, levels_of(party_a, party_b)))


# -- word vectors ----------------------------------------------------------------------

def load_word_vectors(spark: SparkSession, tables_dir: str, output_dir: str | None = None, dim: int = DIM) -> DataFrame:
    """One trusted vector per word; invalid rows and repeated words quarantined."""
    out = output_dir or new_work_path(spark, "load_word_vectors")
    trusted, quarantined = vectors.validate_word_vectors(Tables(spark, tables_dir).word_vectors, dim)
    trusted.write.mode("overwrite").parquet(f"{out}/vectors")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/vectors")


def trusted_vectors(c: Corpus, dim: int = DIM) -> DataFrame:
    return vectors.validate_word_vectors(c.word_vectors, dim)[0]


@with_default_pair
def attach_word_vectors(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Sentence tokens of two parties with their word vectors."""
    c = Corpus(spark, tables_dir)
    toks = c.sentence_tokens(parties=[party_a, party_b])
    return vectors.attach_vectors(toks, trusted_vectors(c)).select(
        "doc_id", "unit_no", "token_no", "party", "word", "vector"
    )


def sentence_means(c: Corpus, party_a: str, party_b: str) -> DataFrame:
    toks = c.sentence_tokens(parties=[party_a, party_b])
    means = vectors.unit_means(toks, trusted_vectors(c), ["doc_id", "unit_no", "party"], "unit_no", DIM)
    return means.select(
        "doc_id", "unit_no", "party", label_of(party_a, party_b).alias("label"), "n_matched", "vector"
    )


@with_default_pair
def mean_embeddings(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Mean word vector of every sentence of two parties with a matched word."""
    return sentence_means(Corpus(spark, tables_dir), party_a, party_b)


@with_default_pair
def embedding_model_input(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """The embedding design table in long form: one row per sentence and dimension."""
    means = mean_embeddings(spark, tables_dir, party_a, party_b)
    return means.select("doc_id", "unit_no", "label", F.posexplode("vector").alias("p", "value")).select(
        "doc_id", "unit_no", "label", (F.col("p") + 1).cast("int").alias("dim"), "value"
    )


def fit_embedding_model(c: Corpus, party_a: str, party_b: str, model_dir: str | None = None):
    ensure_checkpoint_dir(c.spark)
    means = sentence_means(c, party_a, party_b).withColumnRenamed("vector", "x").checkpoint()
    names = [f"v{i}" for i in range(1, DIM + 1)]
    fit = models.fit_logit(means, names, levels_of(party_a, party_b))
    if model_dir:
        fit.save(c.spark, model_dir)
    return fit, means


@with_default_pair
def fit_embedding_classifier(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Maximum-likelihood coefficients of the embedding model (null for dropped terms)."""
    c = Corpus(spark, tables_dir)
    fit, _ = fit_embedding_model(c, party_a, party_b, model_dir or new_work_path(spark, "embedding_model"))
    return fit.coefficients(spark, with_errors=False).select("term", "estimate")


@with_default_pair
def model_coefficients(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Estimate, standard error, z and p value of every embedding-model term."""
    fit, _ = fit_embedding_model(Corpus(spark, tables_dir), party_a, party_b)
    return fit.coefficients(spark)


@with_default_pair
def model_fit_statistics(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Deviances, degrees of freedom, AIC and convergence of the embedding model."""
    fit, _ = fit_embedding_model(Corpus(spark, tables_dir), party_a, party_b)
    return fit.statistics(spark)


@with_default_pair
def predict_probability(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Embedding-model probability of the later party for every sentence."""
    fit, means = fit_embedding_model(Corpus(spark, tables_dir), party_a, party_b)
    return fit.predict(means).select("doc_id", "unit_no", "label", "probability")


@with_default_pair
def embedding_model_evaluation(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Confusion counts and accuracy of the embedding model; predictions written."""
    out = output_dir or new_work_path(spark, "embedding_model_evaluation")
    return evaluate_embedding_model(Corpus(spark, tables_dir), party_a, party_b, out)


def evaluate_embedding_model(c: Corpus, party_a: str, party_b: str, out: str) -> DataFrame:
    """Fit the embedding model, write it with its predictions and fit facts, and count its hits."""
    spark = c.spark
    fit, means = fit_embedding_model(c, party_a, party_b, f"{out}/model")
    fit.predict(means).select("doc_id", "unit_no", "label", "probability").write.mode("overwrite").parquet(
        f"{out}/predictions"
    )
    spark.createDataFrame([(fit.converged, fit.iterations)], "converged boolean, iterations int").write.mode(
        "overwrite"
    ).parquet(f"{out}/fit")
    pred = spark.read.parquet(f"{out}/predictions")
    return models.with_accuracy(models.confusion(pred, levels_of(party_a, party_b)))


@with_default_pair
def classify_text_files(
    spark: SparkSession,
    tables_dir: str,
    party_a: str | None = None,
    party_b: str | None = None,
    *,
    text_files: str,
    vector_files: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Confusion counts of the embedding model, texts and word vectors read from delivered files.

    ``text_files`` holds one ``<doc_id>.txt`` per manifesto and
    ``vector_files`` lines of a word and its values; the register and the
    stop lists come from ``tables_dir``.  Stop words of either party are
    removed from both parties' sentences.  Vector lines that cannot be used
    are written to ``vector_quarantine/``, convergence to ``fit/``.
    """
    out = output_dir or new_work_path(spark, "classify_text_files")
    delivered, unusable = read_word_vectors(spark, vector_files, DIM)
    unusable.write.mode("overwrite").parquet(f"{out}/vector_quarantine")
    # an unusable line still counts as a second line of its word
    no_vector = unusable.select(F.substring_index("line", " ", 1).alias("word"), F.lit(None).cast("array<double>").alias("vector"))
    c = Corpus(spark, tables_dir, read_text_lines(spark, text_files), delivered.unionByName(no_vector))
    own = F.col("party").isNull() | F.col("party").isin(party_a, party_b)
    c.stop_lexicon = c.stop_lexicon.filter(own).withColumn("party", F.lit(None).cast("string"))
    return evaluate_embedding_model(c, party_a, party_b, out)


def vector_coverage_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each party's sentence tokens (and distinct words) that have a vector."""
    c = Corpus(spark, tables_dir)
    toks = c.sentence_tokens().filter(F.col("party").isNotNull())
    vocab = trusted_vectors(c).select("word", F.lit(True).alias("_has")).join(
        toks.select("word").distinct(), "word", "left_semi"
    )
    per_word = toks.groupBy("party", "word").agg(F.count("*").alias("n")).join(vocab, "word", "left")
    has = F.coalesce("_has", F.lit(False))
    return per_word.groupBy("party").agg(
        F.sum("n").alias("tokens"),
        F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).cast("long").alias("covered"),
        F.count("*").alias("words"),
        F.count_if(has).alias("covered_words"),
    ).select("party", "tokens", "covered", (F.col("covered") / F.col("tokens")).alias("coverage"), "words", "covered_words")


@with_default_pair
def model_input_coverage(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None) -> DataFrame:
    """Sentences of each party that each model uses and drops."""
    c = Corpus(spark, tables_dir)
    units = party_sentence_units(c, [party_a, party_b])
    total = units.groupBy("party").agg(F.count("*").alias("sentences"))
    term_used = c.sentence_tokens(parties=[party_a, party_b]).select("doc_id", "unit_no", "party").distinct()
    term_used = term_used.groupBy("party").agg(F.count("*").alias("used")).withColumn("model", F.lit("term"))
    emb_used = sentence_means(c, party_a, party_b).groupBy("party").agg(F.count("*").alias("used")).withColumn(
        "model", F.lit("embedding")
    )
    grid = F.array(
        *[F.struct(F.lit(m).alias("model"), F.lit(p).alias("party")) for m in ("term", "embedding") for p in (party_a, party_b)]
    )
    cells = total.sparkSession.range(1).select(F.explode(grid).alias("g")).select("g.model", "g.party")
    return (
        cells.join(total, "party", "left")
        .join(term_used.unionByName(emb_used), ["model", "party"], "left")
        .select(
            "model",
            "party",
            F.coalesce("sentences", F.lit(0)).cast("long").alias("sentences"),
            F.coalesce("used", F.lit(0)).cast("long").alias("used"),
        )
        .withColumn("dropped", F.col("sentences") - F.col("used"))
    )


# -- held-out evaluation -------------------------------------------------------------

HOLD_OUT_FOLDS = 5
HOLD_OUT_SEED = 17


def held_out_flag(folds: int = HOLD_OUT_FOLDS, seed: int = HOLD_OUT_SEED) -> F.Column:
    """True for rows of held-out manifestos: hash fold 0 of ``folds`` over ``doc_id``.

    Whole manifestos are held out, so sentences of one manifesto never sit on
    both sides; the fold depends only on ``doc_id`` and ``seed``, so every
    executor and every rerun agrees on it without a lookup table.
    """
    return F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(folds)) == 0


def held_out_predictions(c: Corpus, party_a: str, party_b: str, folds: int = HOLD_OUT_FOLDS, seed: int = HOLD_OUT_SEED) -> DataFrame:
    """Per-sentence predictions of both models, each fitted on the training manifestos only.

    ``model, doc_id, unit_no, held_out, label, probability``.  The term model's
    predictors are chosen by TF-IDF over the training sentences alone, so
    nothing about the held-out manifestos leaks into either model.
    """
    ensure_checkpoint_dir(c.spark)
    flag = held_out_flag(folds, seed)
    levels = levels_of(party_a, party_b)
    toks = c.sentence_tokens(parties=[party_a, party_b])
    vocab = vocabulary(c, party_a, party_b, toks=toks.filter(~flag)).checkpoint()
    names = [r["word"] for r in vocab.orderBy("feature_index").collect()]
    terms_design = predictor_counts(toks, names, party_a, party_b).withColumn("held_out", flag).checkpoint()
    term_fit = models.fit_logit(terms_design.filter(~F.col("held_out")), names, levels)
    means = sentence_means(c, party_a, party_b).withColumnRenamed("vector", "x").withColumn("held_out", flag).checkpoint()
    embedding_fit = models.fit_logit(means.filter(~F.col("held_out")), [f"v{i}" for i in range(1, DIM + 1)], levels)
    cols = ["doc_id", "unit_no", "held_out", "label", "probability"]
    term = term_fit.predict(terms_design).select(F.lit("term").alias("model"), *cols, F.lit(term_fit.converged).alias("converged"))
    embedding = embedding_fit.predict(means).select(
        F.lit("embedding").alias("model"), *cols, F.lit(embedding_fit.converged).alias("converged")
    )
    return term.unionByName(embedding)


def accuracy_by_sample(predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``model, sample, manifestos, sentences, correct, accuracy, converged`` per model and sample."""
    predicted = F.when(F.col("probability") > threshold, F.lit(1.0)).otherwise(F.lit(0.0))
    sample = F.when(F.col("held_out"), F.lit("held_out")).otherwise(F.lit("training"))
    return (
        predictions.groupBy("model", sample.alias("sample"))
        .agg(
            F.count_distinct("doc_id").alias("manifestos"),
            F.count("*").alias("sentences"),
            F.count_if(predicted == F.col("label")).alias("correct"),
            F.bool_and("converged").alias("converged"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("sentences"))
        .select("model", "sample", "manifestos", "sentences", "correct", "accuracy", "converged")
    )


@with_default_pair
def held_out_accuracy(spark: SparkSession, tables_dir: str, party_a: str | None = None, party_b: str | None = None, folds: int = HOLD_OUT_FOLDS, seed: int = HOLD_OUT_SEED) -> DataFrame:
    """Accuracy of both models on training and on held-out manifestos.

    In-sample accuracy overstates how well either representation tells the
    parties apart (the predictors are chosen and fitted on the same
    sentences); holding out whole manifestos measures it honestly.
    """
    return accuracy_by_sample(held_out_predictions(Corpus(spark, tables_dir), party_a, party_b, folds, seed))
