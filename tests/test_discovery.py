"""Suggestion jobs against plain-Python statements of what they return."""

import math
import time
from collections import defaultdict

import numpy as np
import pytest
import regex

from quire.plans import topic_jobs
from tests import brute
from tests.conftest import data_dir

D = "sf0.001"


@pytest.fixture(scope="module")
def page_toks():
    return brute.tokens(data_dir(D), "page")


def ranked(scores, k, digits):
    """{key: rank} of the scores with rank at most k, ties kept."""
    rounded = {key: round(s, digits) for key, s in scores.items()}
    order = sorted(rounded.values(), reverse=True)
    ranks = {key: 1 + order.index(s) for key, s in rounded.items()}
    return {key: r for key, r in ranks.items() if r <= k}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_phrase_topic_scores(spark, tables):
    listed, patterns = defaultdict(set), defaultdict(list)
    for d, t, p in brute.dictionary(data_dir(tables)):
        patterns[d, t].append(p)
        parts = tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", p))
        if len(parts) > 1 and not set(p) & {"*", "?"}:
            listed[d, t].add(parts)
    every = set().union(*listed.values())
    shared, own = brute.stop_words(data_dir(tables))
    expected = {}
    for d, no, party, text in brute.units(data_dir(tables), "page", compound=False):
        if party is None:
            continue
        words, items, i = brute.WORD_RE.findall(text), [], 0
        while i < len(words):
            size = max((len(p) for p in every if tuple(words[i : i + len(p)]) == p), default=1)
            items.append(tuple(words[i : i + size]))
            i += size
        items = [x for x in items if len(x) > 1 or x[0] not in shared | own.get(party, set())]
        for topic, ps in patterns.items():
            joined = sum(x in listed[topic] for x in items if len(x) > 1)
            single = sum(any(brute.glob_match(x[0], p) for p in ps) for x in items if len(x) == 1)
            if items:
                expected[(d, no, party, *topic)] = (single + joined, joined, len(items))
    rows = topic_jobs.phrase_topic_scores(spark, data_dir(tables)).collect()
    got = {tuple(r[:5]): (r["hits"], r["phrase_hits"], r["total"]) for r in rows}
    assert got == expected and len(rows) == len(got) and any(v[1] for v in got.values())
