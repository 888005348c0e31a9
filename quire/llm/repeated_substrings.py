"""Removal of long byte strings that occur more than once in the corpus.

A byte goes when some string of ``length`` bytes that covers it also starts
at another place, in the same text or another one.

Ranking every byte position by prefix doubling would sort the whole corpus
several times, so ranks are first given to sampled positions.  The sample is
chosen by content: each string of ``length`` bytes names one anchor inside
it, equal strings name the same one.  Anchors are ranked by the bytes that
follow them; an anchor with a unique rank settles all strings that name it.
The others are ranked again at the larger offset that takes in all their
strings; equal ranks settle them as repeated.  Only what is left, mostly the
edges of repeated passages, is ranked position by position.  A rank is the
64-bit hash of the bytes it stands for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.arrays import encoded, mix, prefix_sums, slices, span_hash
from quire.session import ensure_checkpoint_dir

LENGTH = 400
#: Stands for a null id while tables are joined.
NO_ID = -(2**63)
_SLICE = 1 << 20


def _anchors(data: np.ndarray, window: int) -> np.ndarray:
    """For each position the place of the smallest hashed 8-byte string that starts in the window after it."""
    n = len(data) - 7
    eights = np.empty(n, dtype=np.uint64)
    for k in range(min(8, n)):
        part = data[k : k + (len(data) - k) // 8 * 8].view(np.uint64)
        eights[k::8] = part[: len(eights[k::8])]
    low = (mix(eights) & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _stretches(length: int):
    """Runs of string starts that name the same anchor, with both ranks of the anchor."""
    window = length // 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = encoded(batch["text"])
            ids, versions = batch["id"].to_numpy(), batch["version"].to_numpy()
            for a, b in slices(raw, _SLICE):
                data = np.frombuffer(b"".join(raw[a:b]), dtype=np.uint8)
                if len(data) < length:
                    continue
                ends = np.cumsum([len(t) for t in raw[a:b]])
                anchor = _anchors(data, window)[: len(data) - length + 1]
                cuts = np.r_[0, np.flatnonzero(np.diff(anchor)) + 1, ends[ends < len(anchor)]]
                first = np.unique(cuts)
                last = np.r_[first[1:], len(anchor)] - 1
                text = np.searchsorted(ends, first, side="right")
                last = np.minimum(last, ends[text] - length)
                keep = last >= first
                first, last, text = first[keep], last[keep], text[keep]
                sums = prefix_sums(data)
                at = anchor[first]
                yield pd.DataFrame(
                    {
                        "id": ids[a:b][text],
                        "version": versions[a:b][text],
                        "first": first - (ends[text] - np.array([len(t) for t in raw[a:b]])[text]),
                        "more": last - first,
                        "near": span_hash(sums, at, at + (length - window + 1)).view(np.int64),
                        "far": span_hash(sums, first, last + length).view(np.int64),
                    }
                )

    return run


def _single_positions(length: int):
    """Ranks of all strings that start in the listed stretches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, version, text, spans in zip(batch["id"], batch["version"], encoded(batch["text"]), batch["spans"]):
                sums = prefix_sums(np.frombuffer(text, dtype=np.uint8))
                at = np.concatenate([np.arange(s["first"], s["first"] + s["more"] + 1) for s in spans])
                yield pd.DataFrame(
                    {"id": i, "version": version, "first": at, "rank": span_hash(sums, at, at + length).view(np.int64)}
                )

    return run


def _cut(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(encoded(batch["text"]), batch["spans"]):
                if spans is None or not len(spans):
                    rows.append((len(text), 0, 0, text))
                    continue
                change = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(change, [s["first"] for s in spans], 1)
                np.add.at(change, [s["first"] + s["more"] + length for s in spans], -1)
                gone = np.cumsum(change[:-1]) > 0
                starts = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                rows.append((len(text), len(text) - len(kept), starts, kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    return run


def remove_repeated_substrings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """Texts as UTF-8 bytes without repeated strings: ``id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    All copies of a repeated string go, the first one too.  ``n_spans``
    counts unbroken removed stretches.  Null texts count as empty, and texts
    shorter than ``length`` are unchanged.  Ids are integers or null.  A
    repeated row is another text, so both lose what they share.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named = named.select(F.coalesce("id", F.lit(NO_ID)).alias("id"), "text", F.xxhash64("text").alias("version"))
    key = ["id", "version"]
    place = "id long, version long, first long, more long, near long, far long"
    stretches = named.mapInPandas(_stretches(length), place)
    shared = stretches.groupBy("near").agg(F.count("*").alias("n")).filter("n > 1").select("near").checkpoint()
    open_ = stretches.join(shared, "near").checkpoint()

    ranks = (
        open_.groupBy("near", "far").agg(F.count("*").alias("n"), F.min(F.struct(*key, "first", "more")).alias("one")).checkpoint()
    )
    repeated = open_.join(ranks.filter("n > 1").select("near", "far"), ["near", "far"]).select(*key, "first", "more")
    mixed = ranks.groupBy("near").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("near")
    edges = ranks.join(mixed, "near").select("one.*").groupBy(*key).agg(F.collect_list(F.struct("first", "more")).alias("spans"))
    single = named.join(edges, key).mapInPandas(_single_positions(length), "id long, version long, first long, rank long")
    # sorted by rank, a repeated string has a neighbour of equal rank; only neighbours are held in memory
    order = Window.partitionBy("rank").orderBy(*key, "first")
    alone = F.lag("rank").over(order).isNull() & F.lead("rank").over(order).isNull()
    found = single.withColumn("alone", alone).filter("NOT alone").select(*key, "first", F.lit(0).cast("long").alias("more"))
    spans = repeated.unionByName(found).groupBy(*key).agg(F.collect_list(F.struct("first", "more")).alias("spans"))
    cut = named.join(spans, key, "left").mapInPandas(
        _cut(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cut.withColumn("id", F.when(F.col("id") != NO_ID, F.col("id")))


def repeated_substring_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was removed from every document, the text that is left, and a digest of its bytes.

    Strings are cut by bytes; where that splits a character, ``text`` has the
    replacement character instead.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_substrings(docs).select(
        F.col("id").alias("doc_id"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
