"""Spark jobs against the reference SQL run in DuckDB."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from quire.sources.tables import Tables
from quire.plans import ingest_jobs, model_jobs, term_jobs, text_jobs, topic_jobs
from quire.plans import sql
from tests.conftest import data_dir

TABLES = ["manifesto_lines", "manifestos", "word_vectors", "topic_terms", "stop_lists", "rewrite_rules"]

CASES = [
    ("ingest", ingest_jobs.ingest_manifesto_lines, sql.CURRENT_LINES_SQL),
    ("register", ingest_jobs.validate_register, sql.NORMALISED_REGISTER_SQL),
    ("vectors", model_jobs.load_word_vectors, sql.TRUSTED_VECTORS_SQL),
    ("dictionary", topic_jobs.build_dictionary, sql.CLEAN_DICTIONARY_SQL),
    ("stops", term_jobs.build_stop_lexicon, sql.STOP_LEXICON_SQL),
    ("documents", ingest_jobs.assemble_documents, sql.ASSEMBLED_DOCUMENTS_SQL),
    ("pages", text_jobs.split_pages, sql.PAGES_SQL),
    ("sentences", text_jobs.split_sentences, sql.SENTENCES_SQL),
    ("clean", text_jobs.clean_text, sql.CLEANED_PAGES_SQL),
    ("pages_found", ingest_jobs.page_count_reconciliation, sql.PAGE_COUNT_RECONCILIATION_SQL),
    ("duplicates", ingest_jobs.duplicate_line_report, sql.DUPLICATE_LINE_REPORT_SQL),
]


def duck(tables_dir, query):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(query)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and not isinstance(v, str):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, case):
    _, job, query = case
    d = data_dir(name)
    cols, expected = duck(d, query)
    got = job(spark, d).select(*cols).collect()
    exp = sorted((tuple(norm(v) for v in r) for r in expected), key=key)
    act = sorted((tuple(norm(v) for v in r) for r in got), key=key)
    assert len(act) == len(exp)
    assert act == exp


def test_upsert_equals_all_at_once(spark, tmp_path):
    d = data_dir("sf0.001")
    cols, expected = duck(d, sql.LATEST_USABLE_LINES_SQL)
    days = list(ingest_jobs.load_days(Tables(spark, d).manifesto_lines))
    target = str(tmp_path / "target")
    first = days[: len(days) // 2]
    ingest_jobs.upsert_manifesto_lines(spark, d, target, days=first)
    # replay part of the first half, then the rest, as after a restart
    got = ingest_jobs.upsert_manifesto_lines(spark, d, target, days=first[-3:] + days).select(*cols).collect()
    exp = sorted((tuple(norm(v) for v in r) for r in expected), key=key)
    act = sorted((tuple(norm(v) for v in r) for r in got), key=key)
    assert act == exp


def test_upsert_takes_in_new_days_and_late_rows(spark, tmp_path):
    d = data_dir("sf0.001")
    raw = Tables(spark, d).manifesto_lines
    days = list(ingest_jobs.load_days(raw))
    day = F.date_format(F.to_date("ingested_at"), "yyyyMMdd")
    # the first delivery lacks the last days and half the rows of the others
    early = raw.filter((day < days[len(days) // 2]) & (F.col("line_id") % 2 == 0))
    loads = {"early": early, "whole": raw}
    for name, load in loads.items():
        load.write.parquet(str(tmp_path / name / "manifesto_lines.parquet"))
        Tables(spark, d).manifestos.write.parquet(str(tmp_path / name / "manifestos.parquet"))
    target = str(tmp_path / "target")
    few = ingest_jobs.upsert_manifesto_lines(spark, str(tmp_path / "early"), target).count()
    grown = ingest_jobs.upsert_manifesto_lines(spark, str(tmp_path / "whole"), target)
    cols, expected = duck(d, sql.LATEST_USABLE_LINES_SQL)
    rows = sorted((tuple(norm(v) for v in r) for r in grown.select(*cols).collect()), key=key)
    assert few < len(rows)
    assert rows == sorted((tuple(norm(v) for v in r) for r in expected), key=key)
