"""Keyword-in-context rows equal a plain-Python scan of every page."""

from quire.plans import topic_jobs
from quire.plans.corpus import Corpus
from tests import brute
from tests.conftest import data_dir

D = "odd"
WIDTH = 3


def expected_rows(d, width):
    page_words = {}
    for doc, no, i, _, w in brute.tokens(d, "page", stops=False):
        page_words.setdefault((doc, no), {})[i] = w
    dic = brute.dictionary(d)
    out = []
    for doc, no, i, party, w in brute.tokens(d, "page"):
        if party is None:
            continue
        words = page_words[(doc, no)]
        before = " ".join(words[j] for j in range(i - width, i) if j in words)
        after = " ".join(words[j] for j in range(i + 1, i + width + 1) if j in words)
        for name, topic, pattern in dic:
            if brute.glob_match(w, pattern):
                out.append((doc, no, i, party, name, topic, pattern, w, before, after))
    return sorted(out)


def test_keyword_in_context(spark):
    d = data_dir(D)
    got = sorted(tuple(r) for r in topic_jobs.keyword_in_context(spark, d, width=WIDTH).collect())
    expected = expected_rows(d, WIDTH)
    assert expected, "the test data should contain dictionary hits"
    assert got == expected


def test_zero_width_gives_empty_context(spark):
    rows = topic_jobs.keyword_in_context(spark, data_dir("sf0.001"), width=0).collect()
    assert rows and all(r["before"] == "" and r["after"] == "" for r in rows)


def test_pages_are_cut_once(spark, monkeypatch):
    """Hits and their neighbours come from the same stored words."""
    calls, cut = [], Corpus.pages
    monkeypatch.setattr(Corpus, "pages", lambda c: calls.append(1) or cut(c))
    assert topic_jobs.keyword_in_context(spark, data_dir("sf0.001")).count() > 0
    assert len(calls) == 1
