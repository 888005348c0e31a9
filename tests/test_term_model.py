"""The term model under separation: predictions follow a closed form."""

import math

from quire.plans import model_jobs, term_jobs
from tests.conftest import data_dir

A, B = "amber_coalition", "civic_union"


def test_term_model_matches_closed_form(spark):
    d = data_dir("sf0.001")
    feats = {(r["doc_id"], r["unit_no"]): r for r in term_jobs.select_features(spark, d, A, B).collect()}
    pred = model_jobs.fit_term_classifier(spark, d, A, B).collect()
    assert len(pred) == len(feats)
    plain = [f for f in feats.values() if len(f["indices"]) == 0]
    share = sum(f["label"] for f in plain) / len(plain)
    word_label = {}
    for f in feats.values():
        for i in f["indices"]:
            word_label.setdefault(i, set()).add(f["label"])
    separated = any(len(v) == 1 for v in word_label.values())
    for r in pred:
        f = feats[(r["doc_id"], r["unit_no"])]
        if len(f["indices"]) == 0:
            assert math.isclose(r["probability"], share, abs_tol=1e-6)
        elif all(len(word_label[i]) == 1 for i in f["indices"]):
            assert abs(r["probability"] - f["label"]) < 1e-3
        assert r["converged"] == (not separated and r["converged"])
    cells = {(r["predicted"], r["actual"]): r for r in model_jobs.term_model_evaluation(spark, d, A, B).collect()}
    assert len(cells) == 4
    assert sum(c["n"] for c in cells.values()) == len(feats)
    correct = sum(c["n"] for (p, a), c in cells.items() if p == a)
    assert all(math.isclose(c["accuracy"], correct / len(feats)) for c in cells.values())
