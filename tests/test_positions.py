from collections import Counter

from quire.plans import term_jobs
from quire.plans.corpus import Corpus, default_pair

from .conftest import data_dir


def test_positions_equal_plain_counts(spark):
    d = data_dir("odd")
    c = Corpus(spark, d)
    a, b = sorted(default_pair(c))
    stops = {r["word"] for r in c.stop_lexicon.collect()}
    tokens = [r for r in c.page_word_tokens().collect() if r["word"] not in stops]
    own = {p: Counter(r["word"] for r in tokens if r["party"] == p) for p in (a, b)}
    total = {p: max(sum(own[p].values()), 1) for p in own}
    expected = {}
    for r in tokens:
        x, y = own[a][r["word"]] / total[a], own[b][r["word"]] / total[b]
        entry = expected.setdefault(r["doc_id"], [0, []])
        entry[0] += 1
        if x + y:
            entry[1].append((y - x) / (y + x))
    got = {r["doc_id"]: r for r in term_jobs.manifesto_positions(spark, d).collect()}
    assert got.keys() == expected.keys()
    for doc, (n, scores) in expected.items():
        assert (got[doc]["tokens"], got[doc]["scored"]) == (n, len(scores))
        if scores:
            assert abs(got[doc]["position"] - sum(scores) / len(scores)) < 1e-9
        else:
            assert got[doc]["position"] is None


def test_english_stop_words_only_without_a_shared_list(spark, tmp_path):
    assert term_jobs.default_stop_lexicon(spark, data_dir("sf0.001")).filter("lexicon = 'english'").isEmpty()
    rows = [("own_stops", "own", "Party ")]
    spark.createDataFrame(rows, "lexicon string, corpus string, word string").write.parquet(str(tmp_path / "stop_lists.parquet"))
    words = {(r["party"], r["word"]) for r in term_jobs.default_stop_lexicon(spark, str(tmp_path)).collect()}
    assert {("own", "party"), (None, "the")} <= words
