"""Rewrite-rule firings, labels and the register on the small tables."""

from collections import Counter

from quire.plans import text_jobs
from tests import brute
from tests.conftest import data_dir

D = "sf0.001"


def test_rule_firings_count_text_as_it_stood(spark):
    d = data_dir(D)
    texts, party = brute.doc_texts(d)
    rules = brute.load("/".join([d]), "rewrite_rules")
    by_stage = {s: brute.load_rules(d, s) for s in ("repair", "compound")}
    ids = {}
    for r in rules.itertuples():
        ids.setdefault((r.stage, r.corpus if isinstance(r.corpus, str) else None, r.pattern, r.replacement, r.rule_no), r.rule_id)
    ordered = {}
    for r in rules.sort_values(["stage", "rule_no"]).itertuples():
        ordered.setdefault((r.stage, r.corpus if isinstance(r.corpus, str) else None), []).append(r)
    repl, changed = Counter(), Counter()
    for doc, text in texts.items():
        p = party[doc]
        for _, page in brute.pages(text):
            t = brute.CLEAN_RE.sub("", page)
            for stage in ("repair", "compound"):
                for r in ordered.get((stage, None), []) + (ordered.get((stage, p), []) if p else []):
                    n = t.count(r.pattern)
                    repl[r.rule_id] += n
                    changed[r.rule_id] += n > 0
                    t = t.replace(r.pattern, r.replacement)
    got = text_jobs.rewrite_rule_firings(spark, d).collect()
    assert len(got) == len(rules)
    for r in got:
        assert (r["replacements"], r["pages_changed"]) == (repl[r["rule_id"]], changed[r["rule_id"]])
    assert by_stage


def test_labels_and_levels(spark):
    d = data_dir(D)
    a, b = "civic_union", "amber_coalition"
    rows = text_jobs.encode_labels(spark, d, a, b).collect()
    assert {r["n_levels"] for r in rows} == {2}
    for r in rows:
        assert r["label_index"] == (0.0 if r["label"] == "amber_coalition" else 1.0)
    units = text_jobs.combine_corpora(spark, d, [a, b]).collect()
    assert len(rows) == len(units)
    assert {u["party"] for u in units} == {a, b}
    assert all(u["unit_id"] == f"{u['party']}_{u['doc_id']}_{u['unit_no']}" for u in units)
