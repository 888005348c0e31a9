import pytest

from quire.plans import topic_jobs
from tests import brute
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_page_topic_scores_match_plain_python(spark, name):
    d = data_dir(name)
    got = topic_jobs.page_topic_scores(spark, d)
    cols = ["doc_id", "unit_no", "party", "dictionary", "topic", "hits", "unmatched", "total"]
    expected = sorted(r[:8] for r in brute.topic_scores(d, "page"))
    assert _rows(got, cols) == expected


def test_document_scores_add_up_pages(spark):
    d = data_dir("sf0.001")
    pages = brute.topic_scores(d, "page")
    per_doc = {}
    for doc, _, party, dic, top, hits, _, total, _ in pages:
        h, t, n = per_doc.get((doc, dic, top), (0, 0, 0))
        per_doc[(doc, dic, top)] = (h + hits, t + total, n + 1)
    got = topic_jobs.document_topic_scores(spark, d).collect()
    assert {(r["doc_id"], r["dictionary"], r["topic"]): (r["hits"], r["tokens"], r["pages"]) for r in got} == per_doc


def test_quarantine_accounts_for_every_row(spark):
    from quire.plans import ingest_jobs

    d = data_dir("odd")
    raw = brute.load(d, "manifesto_lines")
    kept = ingest_jobs.ingest_manifesto_lines(spark, d).count()
    out = ingest_jobs.quarantined_lines(spark, d)
    assert kept + out.count() == len(raw)
    assert {r["reason"] for r in out.select("reason").distinct().collect()} <= {
        "repeat", "superseded", "unregistered", "null_text", "blank_text"
    }
