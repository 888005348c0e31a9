"""Streams over day files, restarted halfway, equal the batch definitions."""

from collections import Counter

import pandas as pd
import pytest

from quire.streaming import counts, lines, page_scores
from tests import brute
from tests.conftest import data_dir

D = "odd"


@pytest.fixture(scope="module")
def day_files(tmp_path_factory):
    raw = pd.read_parquet(f"{data_dir(D)}/manifesto_lines.parquet")
    raw["day"] = raw["ingested_at"].dt.strftime("%Y%m%d")
    days = sorted(raw["day"].unique())
    # late days first and early days last, so rows arrive out of order
    order = days[::-1]
    return raw.drop(columns="day"), [(d, raw[raw["day"] == d].drop(columns="day")) for d in order]


def run_in_two_halves(tmp_path, day_files, job):
    _, parts = day_files
    src = tmp_path / "src"
    src.mkdir()
    half = len(parts) // 2
    for i, (day, part) in enumerate(parts[:half]):
        part.to_parquet(src / f"part-{i:04d}-{day}.parquet", index=False)
    out = str(tmp_path / "out")
    job(source=str(src), output_dir=out)
    for i, (day, part) in enumerate(parts[half:], start=half):
        part.to_parquet(src / f"part-{i:04d}-{day}.parquet", index=False)
    return job(source=str(src), output_dir=out)


def latest_usable(tables_dir):
    raw = brute.load(tables_dir, "manifesto_lines")
    reg = brute.load(tables_dir, "manifestos")
    party = {int(r.doc_id): brute.norm_party(brute.none(r.corpus)) for r in reg.itertuples()}
    best = {}
    for r in raw.itertuples():
        text = brute.none(r.text)
        if int(r.doc_id) not in party or text is None:
            continue
        t = text.split("\t", 1)[0]
        if brute.blank(t):
            continue
        key = (int(r.doc_id), int(r.line_no))
        cand = (r.ingested_at, int(r.line_id), t)
        if key not in best or cand[:2] > best[key][:2]:
            best[key] = cand
    return best, party


def test_stream_manifesto_lines(spark, tmp_path, day_files):
    got = run_in_two_halves(
        tmp_path, day_files,
        lambda **kw: lines.stream_manifesto_lines(spark, data_dir(D), max_files_per_trigger=7, **kw),
    ).collect()
    best, _ = latest_usable(data_dir(D))
    assert {(r["doc_id"], r["line_no"]): (r["line_id"], r["text"]) for r in got} == {
        k: (v[1], v[2]) for k, v in best.items()
    }
    assert len(got) == len(best)


def test_stream_word_counts(spark, tmp_path, day_files):
    got = run_in_two_halves(
        tmp_path, day_files, lambda **kw: counts.stream_word_counts(spark, data_dir(D), max_files_per_trigger=60, **kw)
    ).collect()
    expected = Counter((p, w) for _, _, _, p, w in brute.tokens(data_dir(D)) if p is not None)
    assert {(r["party"], r["word"]): r["n"] for r in got} == dict(expected)
    assert len(got) == len(expected)


def test_stream_topic_counts(spark, tmp_path, day_files):
    got = run_in_two_halves(
        tmp_path, day_files, lambda **kw: counts.stream_topic_counts(spark, data_dir(D), max_files_per_trigger=60, **kw)
    ).collect()
    expected = {}
    for _, _, party, dictionary, topic, hits, _, total, _ in brute.topic_scores(data_dir(D)):
        sums = expected.setdefault((party, dictionary, topic), [0, 0])
        sums[0] += hits
        sums[1] += total
    assert {(r["party"], r["dictionary"], r["topic"]): [r["hits"], r["tokens"]] for r in got} == expected
    assert all(abs(r["prop"] - r["hits"] / r["tokens"]) < 1e-12 for r in got)


def test_stream_page_topic_scores(spark, tmp_path, day_files):
    got = run_in_two_halves(
        tmp_path, day_files,
        lambda source, output_dir: page_scores.stream_page_topic_scores(spark, data_dir(D), output_dir=output_dir, source=source),
    ).collect()
    expected = brute.topic_scores(data_dir(D))
    assert sorted(tuple(r)[:8] for r in got) == sorted(r[:8] for r in expected) and got
