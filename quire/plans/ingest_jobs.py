"""Jobs that turn raw loads into the current line table and the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import is_blank
from quire.operators import documents, lines, register
from quire.operators.upsert import LineTable
from quire.plans.corpus import Corpus
from quire.session import materialize, new_work_path
from quire.sources.tables import Tables

CURRENT_SCHEMA = "doc_id bigint, line_no bigint, line_id bigint, text string, ingested_at timestamp"


def ingest_manifesto_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current, de-duplicated lines of registered manifestos; bad rows quarantined.

    Writes ``current/`` (the line table), ``quarantine/`` (rows left out,
    with a reason) and ``counts/`` (raw rows and rows per reason) under
    ``output_dir`` and returns the written line table.
    """
    t = Tables(spark, tables_dir)
    out = output_dir or new_work_path(spark, "ingest_manifesto_lines")
    rows = materialize(lines.classify(t.manifesto_lines, t.manifestos), "classified_lines")
    current = lines.with_first_field(rows.filter(F.col("reason").isNull()))
    current.select(*lines.LINE_COLUMNS).write.mode("overwrite").parquet(f"{out}/current")
    lines.quarantine(rows).write.mode("overwrite").parquet(f"{out}/quarantine")
    lines.load_counts(rows).write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.schema(CURRENT_SCHEMA).parquet(f"{out}/current")


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row kept out of the current line table, with the reason.

    Reasons: ``repeat``, ``superseded``, ``unregistered``, ``null_text`` and
    ``blank_text``.  Together with the current table this accounts for every
    raw row exactly once.
    """
    t = Tables(spark, tables_dir)
    return lines.quarantine(lines.classify(t.manifesto_lines, t.manifestos))


def load_days(raw: DataFrame) -> dict[str, str]:
    """The UTC days present in a load, in order, each with a batch id that tells its contents.

    The id holds the day, its number of rows and a hash of them, so a day
    that gained rows since it was applied is another batch.
    """
    day = F.date_format(F.to_date("ingested_at"), "yyyyMMdd").alias("day")
    rows = raw.groupBy(day).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*lines.LINE_COLUMNS)).alias("h"))
    return {r["day"]: f"{r['day']}.{r['n']}.{r['h'] % 2**64:016x}" for r in rows.orderBy("day").collect()}


def stage_by_day(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """The load written once, partitioned by its UTC day, and read back.

    Each batch then reads only its own day's folder (partition pruning)
    instead of filtering the whole load again.
    """
    day = F.date_format(F.to_date("ingested_at"), "yyyyMMdd")
    raw.select(*lines.LINE_COLUMNS, day.alias("load_day")).write.partitionBy("load_day").parquet(path)
    return spark.read.schema(CURRENT_SCHEMA + ", load_day string").parquet(path)


def upsert_manifesto_lines(
    spark: SparkSession,
    tables_dir: str,
    target_dir: str | None = None,
    days: list[str] | None = None,
) -> DataFrame:
    """Apply the load day by day to a restartable current-line table.

    Each UTC day of ``ingested_at`` is one batch.  Batches already in the
    table's log are skipped, so calling this again after a stop resumes where
    it left off.  New days and days that gained rows since the last call are
    applied; rows seen before change nothing, because the latest version of a
    line wins.  Unusable rows of each batch are kept beside it with a reason
    (``LineTable.quarantine()``).
    """
    t = Tables(spark, tables_dir)
    raw, reg = t.manifesto_lines, t.manifestos
    target = target_dir or new_work_path(spark, "upsert_manifesto_lines")
    table = LineTable(spark, f"{target}/table")
    done = table.applied()
    batches = load_days(raw)
    waiting = {d: batches[d] for d in (days if days is not None else batches) if batches[d] not in done}
    if waiting:
        staged = stage_by_day(spark, raw, new_work_path(spark, "load_by_day"))
        registered = reg.select("doc_id", F.lit(True).alias("_reg"))
        for day, batch_id in waiting.items():
            batch = lines.with_first_field(staged.filter(F.col("load_day") == day).drop("load_day"))
            reason = F.when(F.col("_reg").isNull(), "unregistered").when(is_blank("text"), "blank_or_null_text")
            table.apply(batch_id, batch.join(registered, "doc_id", "left").withColumn("reason", reason).drop("_reg"))
    return table.current()


def validate_register(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The normalised register; rows without a party are also written to ``quarantine/``."""
    out = output_dir or new_work_path(spark, "validate_register")
    reg = register.normalise_register(Tables(spark, tables_dir).manifestos)
    reg.write.mode("overwrite").parquet(f"{out}/register")
    reg.filter(~F.col("usable")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/register")


def assemble_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifesto's current lines joined in order into one text."""
    return Corpus(spark, tables_dir).documents().select("doc_id", "party", "n_lines", "text")


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifesto: raw rows, exact repeats, superseded versions, lines, null current lines."""
    raw = Tables(spark, tables_dir).manifesto_lines
    rows = raw.groupBy("doc_id", "line_no", "line_id").agg(
        F.count("*").alias("copies"),
        F.max("ingested_at").alias("ingested_at"),
        F.max(F.col("text").isNull().cast("int")).alias("null_text"),
    )
    w = Window.partitionBy("doc_id", "line_no").orderBy(F.col("ingested_at").desc(), F.col("line_id").desc())
    ranked = rows.withColumn("_rn", F.row_number().over(w))
    return ranked.groupBy("doc_id").agg(
        F.sum("copies").alias("raw_rows"),
        (F.sum("copies") - F.count("*")).alias("repeated_rows"),
        F.count_if(F.col("_rn") > 1).alias("versions_superseded"),
        F.count_if(F.col("_rn") == 1).alias("lines"),
        F.count_if((F.col("_rn") == 1) & (F.col("null_text") == 1)).alias("null_text_lines"),
    )


def page_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared page count of each manifesto against the pages and markers in its text."""
    c = Corpus(spark, tables_dir)
    cur = c.current_lines()
    found = c.pages().groupBy("doc_id").agg(F.count("*").alias("found_pages"))
    markers = documents.count_markers(cur)
    reg = c.register.select("doc_id", "declared_pages")
    found_pages = F.coalesce("found_pages", F.lit(0)).cast("long")
    out = reg.join(found, "doc_id", "left").join(markers, "doc_id", "left").select(
        "doc_id",
        "declared_pages",
        found_pages.alias("found_pages"),
        F.coalesce("markers", F.lit(0)).cast("long").alias("markers"),
    )
    status = (
        F.when(F.col("found_pages") == 0, "no_text")
        .when(F.col("declared_pages").isNull(), "undeclared")
        .when(F.col("declared_pages") == F.col("found_pages"), "match")
        .otherwise("mismatch")
    )
    return out.withColumn("status", status)
