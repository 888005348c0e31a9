"""Approximate jobs stay within their stated error of the exact answers."""

from collections import Counter

from quire.operators import sketches
from quire.plans import term_jobs
from tests import brute
from tests.conftest import data_dir

D = "sf0.001"


def test_frequent_words_guarantees(spark):
    toks = brute.tokens(data_dir(D), "page")
    exact = Counter(w for *_, w in toks)
    total = sum(exact.values())
    k = 100
    got = {r["word"]: r["n_estimate"] for r in term_jobs.approx_top_words(spark, data_dir(D), k).collect()}
    for w, n in exact.items():
        if n * k >= total:
            assert w in got
        if n * 2 * k < total:
            assert w not in got
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + total / (2 * k)


def test_frequent_words_on_many_small_partitions(spark):
    # made-up skewed word stream spread over many partitions
    words = ["hot"] * 3000 + ["warm"] * 800 + [f"w{i % 700}" for i in range(6200)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(13)
    exact = Counter(words)
    k = 20
    got = {r["word"]: r["n_estimate"] for r in sketches.frequent_words(df, k, m=2 * k).collect()}
    total = len(words)
    assert set(got) >= {w for w, n in exact.items() if n * k >= total}
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + total / (2 * k)


def test_distinct_words_estimate_within_five_percent(spark):
    exact = {r["party"]: r["words"] for r in term_jobs.distinct_words_per_party(spark, data_dir(D)).collect()}
    for r in term_jobs.approx_distinct_words(spark, data_dir(D)).collect():
        assert abs(r["words_estimate"] - exact[r["party"]]) <= 0.05 * exact[r["party"]]


def test_sentence_length_quantiles_rank_error(spark):
    toks = brute.tokens(data_dir(D), "sentence", compound=False, stops=False)
    lengths = {}
    for d, u, _, p, _ in toks:
        if p is not None:
            lengths.setdefault(p, Counter())[(d, u)] += 1
    for r in term_jobs.sentence_length_quantiles(spark, data_dir(D)).collect():
        vals = sorted(lengths[r["party"]].values())
        n = len(vals)
        assert r["sentences"] == n
        lo = sum(1 for v in vals if v < r["length_q"])
        hi = sum(1 for v in vals if v <= r["length_q"])
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n
