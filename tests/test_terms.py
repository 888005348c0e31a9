"""Vocabulary jobs against plain-Python counts on the small tables."""

import math
from collections import Counter, defaultdict

import pytest

from quire.plans import term_jobs, text_jobs
from tests import brute
from tests.conftest import data_dir

D = "sf0.001"


@pytest.fixture(scope="module")
def page_toks():
    return brute.tokens(data_dir(D), "page")


@pytest.fixture(scope="module")
def sent_toks():
    return brute.tokens(data_dir(D), "sentence", compound=False)


def test_page_tokens_match(spark, page_toks):
    got = text_jobs.remove_stop_words(spark, data_dir(D)).collect()
    assert sorted(tuple(r) for r in got) == sorted(page_toks)


def test_word_frequencies_and_top_words(spark, page_toks):
    counts = Counter((p, w) for _, _, _, p, w in page_toks if p is not None)
    got = {(r["party"], r["word"]): r["n"] for r in term_jobs.word_frequencies(spark, data_dir(D)).collect()}
    assert got == dict(counts)
    by_party = defaultdict(dict)
    for (p, w), n in counts.items():
        by_party[p][w] = n
    expected = set()
    for p, ws in by_party.items():
        for w, n in ws.items():
            rank = 1 + sum(1 for m in ws.values() if m > n)
            if rank <= 30:
                expected.add((p, w, n, rank))
    got_top = {tuple(r) for r in term_jobs.top_words(spark, data_dir(D)).collect()}
    assert got_top == expected


def test_unit_counts_and_feature_matrix(spark, page_toks):
    counts = Counter((d, u, w) for d, u, _, _, w in page_toks)
    got = {(r["doc_id"], r["unit_no"], r["word"]): r["n"] for r in term_jobs.unit_term_counts(spark, data_dir(D)).collect()}
    assert got == dict(counts)
    vocab = sorted({w for _, _, w in counts})
    index = {w: i for i, w in enumerate(vocab)}
    rows = term_jobs.document_feature_matrix(spark, data_dir(D)).collect()
    assert {r["n_features"] for r in rows} == {len(vocab)}
    for r in rows:
        words = sorted((index[w], n) for (d, u, w), n in counts.items() if (d, u) == (r["doc_id"], r["unit_no"]))
        assert list(r["indices"]) == [i for i, _ in words]
        assert list(r["counts"]) == [n for _, n in words]


def test_sentence_tf_idf(spark, sent_toks):
    by_party = defaultdict(Counter)
    for _, _, _, p, w in sent_toks:
        if p is not None:
            by_party[p][w] += 1
    expected = brute.tf_idf(by_party)
    got = term_jobs.tf_idf(spark, data_dir(D)).collect()
    assert len(got) == len(expected)
    for r in got:
        n, tf, idf, score = expected[(r["party"], r["word"])]
        assert r["n"] == n
        assert math.isclose(r["tf"], tf, rel_tol=1e-12)
        assert math.isclose(r["idf"], idf, abs_tol=1e-12)
        assert math.isclose(r["tf_idf"], score, abs_tol=1e-12)


def test_tf_sums_to_one_per_party(spark):
    sums = term_jobs.tf_idf(spark, data_dir(D)).groupBy("party").sum("tf").collect()
    assert all(math.isclose(r[1], 1.0, rel_tol=1e-9) for r in sums)


def test_matrix_summary_and_distinct_words(spark, page_toks):
    toks = [(d, u, p, w) for d, u, _, p, w in page_toks if p is not None]
    got = {r["party"]: r for r in term_jobs.matrix_summary(spark, data_dir(D)).collect()}
    dist = {r["party"]: r for r in term_jobs.distinct_words_per_party(spark, data_dir(D)).collect()}
    for p in {t[2] for t in toks}:
        mine = [t for t in toks if t[2] == p]
        units = {(d, u) for d, u, _, _ in mine}
        words = Counter(w for *_, w in mine)
        cells = {(d, u, w) for d, u, _, w in mine}
        assert got[p]["units"] == len(units)
        assert got[p]["features"] == len(words)
        assert got[p]["cells"] == len(cells)
        assert math.isclose(got[p]["sparsity"], 1 - len(cells) / (len(units) * len(words)))
        assert dist[p]["tokens"] == len(mine)
        assert dist[p]["words"] == len(words)
        assert dist[p]["hapax"] == sum(1 for n in words.values() if n == 1)
        assert dist[p]["documents"] == len({d for d, *_ in mine})


def test_select_features_keeps_every_sentence(spark, sent_toks):
    a, b = "amber_coalition", "civic_union"
    rows = term_jobs.select_features(spark, data_dir(D), a, b).collect()
    sentences = {(d, u) for d, u, _, p, _ in sent_toks if p in (a, b)}
    assert {(r["doc_id"], r["unit_no"]) for r in rows} == sentences
    vocab = {r["word"]: r["feature_index"] for r in term_jobs.predictor_vocabulary(spark, data_dir(D), a, b).collect()}
    assert sorted(vocab.values()) == list(range(len(vocab)))
    assert sorted(vocab, key=vocab.get) == sorted(vocab)
    inv = {i: w for w, i in vocab.items()}
    for r in rows:
        words = Counter(w for d, u, _, p, w in sent_toks if (d, u) == (r["doc_id"], r["unit_no"]) and w in vocab)
        assert {inv[i]: n for i, n in zip(r["indices"], r["counts"])} == dict(words)
        assert r["label"] == (1.0 if r["doc_id"] in {d for d, _, _, p, _ in sent_toks if p == b} else 0.0)
    long_form = term_jobs.term_model_input(spark, data_dir(D), a, b)
    assert long_form.count() == len(rows) * len(vocab)


def test_top_terms_keep_ties(spark):
    top = term_jobs.top_terms_per_group(spark, data_dir(D), k=1).collect()
    scores = term_jobs.tf_idf(spark, data_dir(D)).collect()
    for p in {r["party"] for r in scores}:
        best = max(round(r["tf_idf"], 9) for r in scores if r["party"] == p)
        tied = {r["word"] for r in scores if r["party"] == p and round(r["tf_idf"], 9) == best}
        assert {r["word"] for r in top if r["party"] == p} == tied
