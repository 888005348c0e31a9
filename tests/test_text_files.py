"""Sentence classification from delivered text and vector files."""

from quire.plans import model_jobs
from tests import brute
from tests.conftest import data_dir

D = "sf0.001"
A, B = "amber_coalition", "civic_union"


def test_classify_text_files(spark, tmp_path):
    docs, party = brute.current_lines(data_dir(D))
    texts, vectors = tmp_path / "texts", tmp_path / "vectors.txt"
    texts.mkdir()
    for d, lines in docs.items():
        (texts / f"{d}.txt").write_text("".join(f"{t}\tfooter\n" for _, t in lines), encoding="utf-8")
    delivered = [r for r in brute.load(data_dir(D), "word_vectors").itertuples() if r.vector is not None and not any(x != x for x in r.vector)]
    rows = [(r.word, len(r.vector), " ".join(map(str, r.vector))) for r in delivered] + [("broken", 2, "1 2")]
    vectors.write_text("".join(f"{w} {values}\n" for w, _, values in rows), encoding="utf-8")
    out = tmp_path / "out"
    cells = model_jobs.classify_text_files(
        spark, data_dir(D), A, B, text_files=str(texts), vector_files=str(vectors), output_dir=str(out)
    ).collect()

    words = [w for w, *_ in rows]
    known = {w for w, n, _ in rows if n == 200 and words.count(w) == 1}
    shared, own = brute.stop_words(data_dir(D))
    stops = shared | own.get(A, set()) | own.get(B, set())
    used = {(d, no): p for d, no, _, p, w in brute.tokens(data_dir(D), "sentence", compound=False, stops=False) if p in (A, B) and w in known - stops}
    assert {(r["predicted"], r["actual"]) for r in cells} == {(p, a) for p in (A, B) for a in (A, B)}
    assert {r["sentences"] for r in cells} == {len(used)}
    for p in (A, B):
        assert sum(r["n"] for r in cells if r["actual"] == p) == list(used.values()).count(p)
    assert cells[0]["accuracy"] > 0.6
    bad = spark.read.parquet(f"{out}/vector_quarantine").collect()
    assert len(bad) == sum(n != 200 for _, n, _ in rows) and "broken 1 2" in {r["line"] for r in bad}
    assert spark.read.parquet(f"{out}/fit").first()["converged"] is not None
