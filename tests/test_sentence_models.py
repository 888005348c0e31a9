"""Inputs and reports of the two-party sentence models against plain Python."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from quire.plans import model_jobs, term_jobs
from tests import brute
from tests.conftest import data_dir

D = data_dir("sf0.001")
A, B = "amber_coalition", "civic_union"


@pytest.fixture(scope="module")
def tokens():
    return brute.tokens(D, "sentence", compound=False)


@pytest.fixture(scope="module")
def vectors():
    rows = defaultdict(list)
    for r in brute.load(D, "word_vectors").itertuples():
        rows[r.word].append(r.vector)
    usable = lambda v: v is not None and len(v) == 200 and not any(x is None or x != x for x in v)
    return {w: np.array(vs[0], dtype=float) for w, vs in rows.items() if len(vs) == 1 and usable(vs[0])}


@pytest.fixture(scope="module")
def sentences(tokens):
    """{(doc_id, unit_no): (party, words)} of the two parties."""
    out = {}
    for d, no, _, p, w in tokens:
        if p in (A, B):
            out.setdefault((d, no), (p, []))[1].append(w)
    return out


def test_class_balance(spark, sentences):
    n = Counter(p for p, _ in sentences.values())
    got = {r["party"]: (r["n"], r["share"]) for r in term_jobs.class_balance(spark, D, A, B).collect()}
    assert got == {p: (n[p], n[p] / len(sentences)) for p in (A, B)}


def test_preview_and_separation(spark, sentences):
    vocabulary = {r["word"]: r["feature_index"] for r in term_jobs.predictor_vocabulary(spark, D, A, B).collect()}
    preview = sorted(term_jobs.preview_features(spark, D, A, B).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in preview] == list(range(1, 11))
    assert [(r["doc_id"], r["unit_no"]) for r in preview] == sorted(sentences)[:10]
    for r in preview:
        party, words = sentences[r["doc_id"], r["unit_no"]]
        counts = Counter(vocabulary[w] for w in words if w in vocabulary)
        assert r["label"] == (party == B) and dict(zip(r["indices"], r["counts"])) == counts
    uses = {w: [sum(w in words for p, words in sentences.values() if p == party) for party in (A, B)] for w in vocabulary}
    got = {r["word"]: [r["sentences_a"], r["sentences_b"], r["separating"]] for r in term_jobs.separation_check(spark, D, A, B).collect()}
    assert got == {w: [*n, 0 in n] for w, n in uses.items()}


def test_ranked_terms_and_scores_by_document(spark):
    top = [tuple(r) for r in term_jobs.top_terms_per_group(spark, D).select("party", "word", "tf_idf").collect()]
    by_word = defaultdict(list)
    for _, w, s in top:
        by_word[w].append(s)
    report = term_jobs.ranked_term_report(spark, D).collect()
    assert {(r["party"], r["word"]) for r in report} == {t[:2] for t in top}
    assert all(math.isclose(r["median_score"], statistics.median(by_word[r["word"]]), rel_tol=1e-9) for r in report)
    for party in {t[0] for t in top}:
        rows = sorted((r for r in report if r["party"] == party), key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda r: (-r["median_score"], r["word"]))
    counts = defaultdict(Counter)
    for d, *_, w in brute.tokens(D):
        counts[d][w] += 1
    expected = brute.tf_idf(counts)
    got = {(r["doc_id"], r["word"]): r["tf_idf"] for r in term_jobs.tf_idf_by_document(spark, D).collect()}
    assert got.keys() == expected.keys() and all(math.isclose(got[k], expected[k][3], abs_tol=1e-12) for k in got)


def test_vectors_of_sentences(spark, tokens, sentences, vectors):
    expected = {(d, no, i): (p, w) for d, no, i, p, w in tokens if p in (A, B) and w in vectors}
    attached = model_jobs.attach_word_vectors(spark, D, A, B).collect()
    assert {(r["doc_id"], r["unit_no"], r["token_no"]): (r["party"], r["word"]) for r in attached} == expected
    assert len(attached) == len(expected) and all(np.array_equal(r["vector"], vectors[r["word"]]) for r in attached)
    means = {}
    for key, (p, words) in sentences.items():
        found = [vectors[w] for w in words if w in vectors]
        if found:
            means[key] = (p == B, len(found), np.mean(found, axis=0))
    got = {(r["doc_id"], r["unit_no"]): r for r in model_jobs.mean_embeddings(spark, D, A, B).collect()}
    assert got.keys() == means.keys()
    assert all((r["label"], r["n_matched"]) == means[k][:2] and np.allclose(r["vector"], means[k][2]) for k, r in got.items())
    cells = model_jobs.embedding_model_input(spark, D, A, B).toPandas()
    assert len(cells) == 200 * len(means) and set(cells["dim"]) == set(range(1, 201))
    assert all(math.isclose(c.value, means[c.doc_id, c.unit_no][2][c.dim - 1], abs_tol=1e-9) for c in cells.sample(500, random_state=1).itertuples())


def test_coverage(spark, tokens, sentences, vectors):
    words = defaultdict(Counter)
    for *_, p, w in tokens:
        if p is not None:
            words[p][w] += 1
    expected = {}
    for p, counts in words.items():
        covered = {w: n for w, n in counts.items() if w in vectors}
        total, n = sum(counts.values()), sum(covered.values())
        expected[p] = (total, n, n / total, len(counts), len(covered))
    assert {r["party"]: tuple(r[1:]) for r in model_jobs.vector_coverage_by_party(spark, D).collect()} == expected
    units = Counter(p for _, _, p, _ in brute.units(D, "sentence", compound=False))
    got = {(r["model"], r["party"]): tuple(r[2:]) for r in model_jobs.model_input_coverage(spark, D, A, B).collect()}
    for p in (A, B):
        own = [ws for party, ws in sentences.values() if party == p]
        for model, used in (("term", len(own)), ("embedding", sum(any(w in vectors for w in ws) for ws in own))):
            assert got[model, p] == (units[p], used, units[p] - used)


def test_predictions_carry_the_right_party(spark, sentences, vectors):
    labels = {(r["doc_id"], r["unit_no"]): (r["actual"], r["predicted"]) for r in model_jobs.predict_label(spark, D, A, B).collect()}
    assert {k: v[0] for k, v in labels.items()} == {k: p for k, (p, _) in sentences.items()}
    most = max(Counter(p for p, _ in sentences.values()).values())
    assert sum(a == p for a, p in labels.values()) >= most
    cells = model_jobs.embedding_model_evaluation(spark, D, A, B).collect()
    used = Counter(p for p, words in sentences.values() if any(w in vectors for w in words))
    for p in (A, B):
        assert sum(r["n"] for r in cells if r["actual"] == p) == used[p]
    right = sum(r["n"] for r in cells if r["actual"] == r["predicted"])
    assert all(math.isclose(r["accuracy"], right / sum(used.values())) for r in cells) and right >= max(used.values())
