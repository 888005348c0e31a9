"""Every raw line is either current or kept out with the right reason."""

from collections import Counter

import pytest

from quire.plans import ingest_jobs
from tests import brute
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reasons_account_for_every_row(spark, tmp_path, tables):
    raw = brute.load(data_dir(tables), "manifesto_lines")
    registered = set(brute.load(data_dir(tables), "manifestos")["doc_id"])
    newest_first = raw.sort_values(["ingested_at", "line_id"], ascending=False)
    expected, lines, rows = Counter(), set(), set()
    for r in newest_first.itertuples():
        text, line = brute.none(r.text), (r.doc_id, r.line_no)
        if r.line_id in rows:
            reason = "repeat"
        elif line in lines:
            reason = "superseded"
        elif r.doc_id not in registered:
            reason = "unregistered"
        elif text is None:
            reason = "null_text"
        else:
            reason = "blank_text" if brute.blank(text.split("\t", 1)[0]) else None
        rows.add(r.line_id)
        lines.add(line)
        expected[r.line_id, reason] += 1
    current = ingest_jobs.ingest_manifesto_lines(spark, data_dir(tables), str(tmp_path)).collect()
    kept_out = ingest_jobs.quarantined_lines(spark, data_dir(tables)).collect()
    assert Counter([(r["line_id"], None) for r in current] + [(r["line_id"], r["reason"]) for r in kept_out]) == expected
    counts = spark.read.parquet(f"{tmp_path}/counts").first().asDict()
    reasons = Counter(r["reason"] for r in kept_out)
    assert counts.pop("raw_rows") == len(raw) and counts == {reason: reasons[reason] for reason in counts}
