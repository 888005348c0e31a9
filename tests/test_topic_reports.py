"""Topic reports against plain-Python scores of the small and the odd tables."""

import math
from collections import Counter, defaultdict

import pytest
import regex

from quire.plans import topic_jobs
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def scores(tables):
    """(doc_id, unit_no, party, dictionary, topic, hits, unmatched, total, prop) per page and topic."""
    return brute.topic_scores(tables)


def close(a, b):
    return a == b or math.isclose(a, b, rel_tol=1e-9)


def same(got, expected):
    assert got.keys() == expected.keys() and got
    assert all(close(x, y) for key in got for x, y in zip(got[key], expected[key], strict=True))


def test_party_summary_and_profile(spark, tables, scores):
    groups = defaultdict(list)
    for r in scores:
        groups[r[2:5]].append(r)
    expected = {}
    for key, rows in groups.items():
        hits, total = sum(r[5] for r in rows), sum(r[7] for r in rows)
        expected[key] = (len(rows), sum(r[5] > 0 for r in rows), hits, total, hits / total, sum(r[8] for r in rows) / len(rows))
    same({tuple(r[:3]): tuple(r[3:]) for r in topic_jobs.party_topic_summary(spark, tables).collect()}, expected)
    ordered = sorted((r[3], r[4], r[2], r[0], r[1], r[5], r[8]) for r in scores)
    profile = sorted(topic_jobs.topic_profile_report(spark, tables).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in profile] == list(range(1, len(ordered) + 1))
    assert [tuple(r[:6]) for r in profile] == [r[:6] for r in ordered]


def test_share_by_year(spark, tables, scores):
    register = brute.load(tables, "manifestos")
    year = {int(r.doc_id): int(r.election_year) for r in register.itertuples() if brute.none(r.election_year) is not None}
    groups = defaultdict(list)
    for r in scores:
        if r[0] in year:
            groups[(year[r[0]], *r[2:5])].append(r)
    expected = {}
    for key, rows in groups.items():
        hits, total = sum(r[5] for r in rows), sum(r[7] for r in rows)
        expected[key] = (len({r[0] for r in rows}), hits, total, hits / total)
    same({tuple(r[:4]): tuple(r[4:]) for r in topic_jobs.topic_share_by_year(spark, tables).collect()}, expected)


def test_proportions_of_all_documents(spark, tables):
    expected = {(r[0], r[1], r[3], r[4]): (r[8],) for r in brute.topic_scores(tables, with_party_only=False)}
    same({tuple(r[:4]): (r["prop"],) for r in topic_jobs.dictionary_proportion(spark, tables).collect()}, expected)


def test_sentence_scores(spark, tables):
    expected = {r[:5]: (r[5], r[6], r[8]) for r in brute.topic_scores(tables, "sentence")}
    same({tuple(r[:5]): tuple(r[5:]) for r in topic_jobs.sentence_topic_scores(spark, tables).collect()}, expected)


def test_entry_audit_and_glob_expansion(spark, tables):
    counts = Counter(w for *_, w in brute.tokens(tables))
    entries, globs = {}, {}
    for entry in brute.dictionary(tables):
        found = {w: n for w, n in counts.items() if brute.glob_match(w, entry[2])}
        can_match = regex.fullmatch(r"[\p{L}\p{M}\p{N}_*?]+", entry[2]) is not None
        entries[entry] = (sum(found.values()), len(found), not found, can_match)
        if set(entry[2]) & {"*", "?"}:
            globs |= {(*entry, w): (n,) for w, n in found.items()}
    same({tuple(r[:3]): tuple(r[3:]) for r in topic_jobs.dictionary_entry_audit(spark, tables).collect()}, entries)
    same({tuple(r[:4]): (r["n"],) for r in topic_jobs.glob_pattern_expansion(spark, tables).collect()}, globs)
