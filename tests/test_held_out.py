"""Held-out evaluation: manifestos split cleanly, fits see training rows only."""

import numpy as np
import pytest

from quire.plans import model_jobs, term_jobs
from quire.plans.corpus import Corpus, default_pair
from tests.conftest import data_dir

D = "odd"


@pytest.fixture(scope="module")
def run(spark):
    c = Corpus(spark, data_dir(D))
    a, b = default_pair(c)
    pred = model_jobs.held_out_predictions(c, a, b).toPandas()
    means = model_jobs.sentence_means(c, a, b).withColumn("held_out", model_jobs.held_out_flag()).toPandas()
    return c, a, b, pred, means


def test_manifestos_fall_on_one_side(run):
    _, _, _, pred, _ = run
    sides = pred.groupby("doc_id")["held_out"].nunique()
    assert (sides == 1).all()
    assert pred["held_out"].any() and (~pred["held_out"]).any()


def newton_logit(x, y, iters=50):
    x = np.hstack([np.ones((x.shape[0], 1)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        step = np.linalg.lstsq(x.T @ (x * w[:, None]), x.T @ (y - p), rcond=None)[0]
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_embedding_model_is_fitted_on_training_rows_only(run):
    _, _, _, pred, means = run
    train = means[~means["held_out"]]
    beta = newton_logit(np.vstack(train["vector"].to_numpy()), train["label"].to_numpy())
    test = means[means["held_out"]].sort_values(["doc_id", "unit_no"])
    xt = np.hstack([np.ones((len(test), 1)), np.vstack(test["vector"].to_numpy())])
    expected = 1 / (1 + np.exp(-xt @ beta))
    got = (
        pred[(pred["model"] == "embedding") & pred["held_out"]]
        .sort_values(["doc_id", "unit_no"])["probability"]
        .to_numpy()
    )
    assert len(got) == len(expected)
    assert np.allclose(got, expected, atol=1e-5)


def test_summary_matches_predictions(spark, run):
    _, _, _, pred, _ = run
    summary = model_jobs.accuracy_by_sample(spark.createDataFrame(pred)).toPandas()
    pred = pred.assign(
        sample=np.where(pred["held_out"], "held_out", "training"),
        ok=((pred["probability"] > 0.5).astype(float) == pred["label"]),
    )
    expected = pred.groupby(["model", "sample"]).agg(
        manifestos=("doc_id", "nunique"), sentences=("ok", "size"), correct=("ok", "sum")
    )
    for r in summary.itertuples():
        e = expected.loc[(r.model, r.sample)]
        assert (r.manifestos, r.sentences, r.correct) == (e.manifestos, e.sentences, e.correct)
        assert r.accuracy == pytest.approx(e.correct / e.sentences)
    assert len(summary) == len(expected) == 4


def test_term_predictors_come_from_training_sentences(run):
    c, a, b, pred, _ = run
    toks = c.sentence_tokens(parties=[a, b])
    vocab = term_jobs.vocabulary(c, a, b, toks=toks.filter(~model_jobs.held_out_flag()))
    everything = term_jobs.vocabulary(c, a, b, toks=toks)
    assert {r["word"] for r in vocab.collect()} != {r["word"] for r in everything.collect()}
    rows = term_jobs.feature_rows(c, a, b, vocab, toks).toPandas()
    rows["words"] = [str((list(i), list(n))) for i, n in zip(rows["indices"], rows["counts"])]
    # sentences that look alike to the training vocabulary must get the same probability
    term = pred[pred["model"] == "term"].merge(rows[["doc_id", "unit_no", "words"]], on=["doc_id", "unit_no"])
    spread = term.groupby("words")["probability"].agg(lambda p: p.max() - p.min())
    assert len(term) == len(rows) and len(spread) > 10 and spread.max() < 1e-9
