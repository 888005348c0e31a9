"""Small documents are cut as whole texts, large ones line by line, with the same pieces."""

from pyspark.sql import functions as F

from quire.functions.text import clean
from quire.operators import documents, lines
from quire.plans.corpus import Corpus, number_units

# made up for the test: boundaries inside lines, between lines and at both ends
TEXTS = {
    1: ["<pb n='1'/>We build. Homes for", "all!", " ?! Now <pb/>", "<pb/> and. then. Élan", "  ends.  "],
    2: ["no marker. here", "Or here? ", "  yes."],
    3: ["!! .", ". A", "<pb"],
}


def _corpus(spark):
    rows = [(d, 10 * i, t) for d, ts in TEXTS.items() for i, t in enumerate(ts)]
    register = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id bigint, party string")
    return Corpus(spark, "", spark.createDataFrame(rows, "doc_id bigint, line_no bigint, text string"), register=register)


def test_both_ways_cut_the_same_pieces(spark, monkeypatch):
    found = []
    for limit in (1 << 20, 40, 0):
        monkeypatch.setattr(documents, "WHOLE_TEXT", limit)
        c = _corpus(spark)
        found.append([sorted(map(tuple, df.collect()), key=str) for df in (c.pages(), c.sentences(), c.sentences(["a"]))])
    assert found[0] == found[1] == found[2]
    assert {row[0] for row in found[0][0]} == {1, 2, 3} and {row[0] for row in found[0][2]} == {1}


def test_latest_lines_are_the_same_by_document(spark):
    rows = [(1, 1, 1, 5), (2, 1, 1, 5), (2, 1, 1, 5), (3, 1, 1, 4), (4, 1, 2, 1), (5, 2, 1, 1), (6, 2, 2, 9), (7, 2, 2, 8)]
    raw = spark.createDataFrame(rows, "line_id bigint, doc_id bigint, line_no bigint, ingested_at bigint")
    assert sorted(lines.latest_by_document(raw).collect()) == sorted(lines.latest_versions(raw).collect())


def test_texts_are_cleaned_once(spark, capsys):
    pages = _corpus(spark).pages().withColumn("text", clean("text"))
    capsys.readouterr()
    number_units(pages.withColumn("text", F.concat("text", F.lit(""))), "page_no").explain("simple")
    assert capsys.readouterr().out.count("regexp_replace") == 1
