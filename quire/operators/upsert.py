"""A restartable, batch-by-batch current-line table on plain Parquet.

The table is a folder of batch files, compacted snapshots and a log.
Applying a batch writes its rows (usable ones, and quarantined ones with a
reason) under the batch's sequence number and only then logs the batch; a
restart skips logged batches and simply rewrites a batch whose log entry is
missing.  Every ``compact_every`` batches the latest snapshot and the
batches after it are folded into a new snapshot (latest version per key
wins).  The current table is the latest version per key over the newest
snapshot plus the logged batches after it.

Because "latest version wins" is idempotent and order independent, replaying
a batch or applying batches out of order gives the same table as processing
all rows at once, and no batch rewrites the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.lines import LINE_COLUMNS, latest_versions

SCHEMA = "doc_id bigint, line_no bigint, line_id bigint, text string, ingested_at timestamp"
BATCH_SCHEMA = SCHEMA + ", reason string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


class LineTable:
    """Current line table at ``path`` keyed by ``(doc_id, line_no)``."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 32):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every

    def _log(self) -> list[tuple[int, str]]:
        out = []
        for name in list_names(self.spark, f"{self.path}/log"):
            seq, _, batch = name.partition("_")
            if seq.isdigit():
                out.append((int(seq), batch))
        return sorted(out)

    def applied(self) -> set[str]:
        return {b for _, b in self._log()}

    def version(self) -> int:
        log = self._log()
        return log[-1][0] if log else 0

    def _snapshot(self) -> int:
        done = [
            int(n) for n in list_names(self.spark, f"{self.path}/snapshots")
            if n.isdigit() and exists(self.spark, f"{self.path}/snapshots/{n}/_SUCCESS")
        ]
        logged = self.version()
        done = [s for s in done if s <= logged]
        return max(done) if done else 0

    def _batch_paths(self, after: int) -> list[str]:
        return [f"{self.path}/batches/{seq:08d}" for seq, _ in self._log() if seq > after]

    def _union(self) -> DataFrame:
        snap = self._snapshot()
        parts = []
        if snap:
            parts.append(self.spark.read.schema(SCHEMA).parquet(f"{self.path}/snapshots/{snap:08d}"))
        paths = self._batch_paths(snap)
        if paths:
            rows = self.spark.read.schema(BATCH_SCHEMA).parquet(*paths)
            parts.append(rows.filter(F.col("reason").isNull()).select(*LINE_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self) -> DataFrame:
        """The current version of every line."""
        return latest_versions(self._union()).select(*LINE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Rows of every applied batch that were not usable, with their reason."""
        paths = self._batch_paths(0)
        if not paths:
            return self.spark.createDataFrame([], BATCH_SCHEMA)
        return self.spark.read.schema(BATCH_SCHEMA).parquet(*paths).filter(F.col("reason").isNotNull())

    def apply(self, batch_id: str, rows: DataFrame) -> bool:
        """Add batch ``batch_id``: rows with a null ``reason`` are usable versions.

        Returns False when the batch was already applied.
        """
        if "_" in batch_id or "/" in batch_id:
            raise ValueError("batch ids may not contain '_' or '/'")
        if batch_id in self.applied():
            return False
        seq = self.version() + 1
        if "reason" not in rows.columns:
            rows = rows.withColumn("reason", F.lit(None).cast("string"))
        rows.select(*LINE_COLUMNS, "reason").write.mode("overwrite").parquet(f"{self.path}/batches/{seq:08d}")
        touch(self.spark, f"{self.path}/log/{seq:08d}_{batch_id}")
        if seq - self._snapshot() >= self.compact_every:
            self.compact()
        return True

    def compact(self) -> None:
        """Fold the newest snapshot and the batches after it into a new snapshot."""
        seq = self.version()
        if seq == 0 or seq == self._snapshot():
            return
        self.current().write.mode("overwrite").parquet(f"{self.path}/snapshots/{seq:08d}")
