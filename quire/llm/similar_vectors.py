"""Links between vectors of one label whose cosine is high enough.

Every two different vectors of a label are compared.  Vectors are packed into
blocks of many rows, which are stored once; each task then reads two groups of
blocks and multiplies block by block, so what is stored and shuffled grows
with the vectors and not with their pairs.  A first look in single precision
leaves out pairs that are clearly too far apart; the others are confirmed by
their cosine in double precision.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.arrays import linked_groups
from quire.llm.components import connected_components
from quire.llm.vectors import usable
from quire.session import ensure_checkpoint_dir

COSINE = 0.93
#: Vectors of a block.
TILE = 2048
#: Pairs confirmed at once.
PAIRS = 1 << 15
#: Bytes of vectors that a task holds while it compares them with others.
GROUP_BYTES = 32 << 20
#: Fewest groups of blocks, so that small tables are compared by several tasks too.
GROUPS = 8
BLOCK = "label string, size int, n int, keys binary, first binary, copies binary, vectors binary"


def _packed(kind: str):
    """Vectors as bytes, with a digest that stands for the vector."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["vector"] = [(np.asarray(v, dtype=kind) + np.dtype(kind).type(0)).tobytes() for v in batch["vector"]]
            batch["key"] = [hashlib.blake2b(v, digest_size=16).digest() for v in batch["vector"]]
            yield batch

    return run


def _blocks(tile: int):
    """Blocks of up to ``tile`` vectors from rows sorted by label and size."""

    def block(kind: tuple, rows: pd.DataFrame) -> dict:
        return {
            "label": kind[0],
            "size": kind[1],
            "n": len(rows),
            "keys": b"".join(rows["key"]),
            "first": rows["first"].to_numpy(np.int64).tobytes(),
            "copies": rows["copies"].to_numpy(np.int64).tobytes(),
            "vectors": b"".join(rows["vector"]),
        }

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, pd.DataFrame] = {}
        for batch in batches:
            for kind, rows in batch.groupby(["label", "size"]):
                if kind not in held:
                    # rows are sorted: blocks of earlier kinds are complete
                    for k in list(held):
                        yield pd.DataFrame([block(k, held.pop(k))])
                else:
                    rows = pd.concat([held.pop(kind), rows])
                while len(rows) > tile:
                    yield pd.DataFrame([block(kind, rows.iloc[:tile])])
                    rows = rows.iloc[tile:]
                held[kind] = rows
        for k, rows in held.items():
            yield pd.DataFrame([block(k, rows)])

    return run


def _members(tile: int):
    """One row for each vector of a block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                yield pd.DataFrame(
                    {
                        "node": b.no * tile + np.arange(b.n),
                        "label": b.label,
                        "size": b.size,
                        "key": [b.keys[i : i + 16] for i in range(0, len(b.keys), 16)],
                        "first": np.frombuffer(b.first, np.int64),
                        "copies": np.frombuffer(b.copies, np.int64),
                    }
                )

    return run


def _unit(packed: bytes, n: int, kind: str) -> np.ndarray:
    vectors = np.frombuffer(packed, dtype=kind).reshape(n, -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _linked(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``x`` and ``y`` of the pairs of unit vectors with at least this cosine."""
    # more than single precision can be off by for vectors of length one
    slack = 1e-6 + 2.5e-7 * x.shape[1]
    left, right = np.nonzero(x.astype(np.float32) @ y.astype(np.float32).T >= cosine - slack)
    good = np.zeros(len(left), dtype=bool)
    for i in range(0, len(left), PAIRS):
        a, b = left[i : i + PAIRS], right[i : i + PAIRS]
        good[i : i + PAIRS] = np.einsum("ij,ij->i", x[a], y[b]) >= cosine
    return left[good], right[good]


def _links(cosine: float, kind: str, tile: int):
    """Number of linked vectors, and a member of the same group, for each vector of two blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                same = b.no == b.other_no
                x = _unit(b.vectors, b.n, kind)
                y = x if same else _unit(b.other_vectors, b.other_n, kind)
                left, right = _linked(x, y, cosine)
                if same:
                    apart = left != right
                    left, right = left[apart], right[apart]
                if not len(left):
                    continue
                n = np.bincount(left, np.frombuffer(b.other_copies, np.int64)[right], b.n)
                ids = b.no * tile + np.arange(b.n)
                if not same:
                    n = np.append(n, np.bincount(right, np.frombuffer(b.copies, np.int64)[left], b.other_n))
                    ids = np.append(ids, b.other_no * tile + np.arange(b.other_n))
                    right = right + b.n
                use = np.flatnonzero(n)
                at = np.zeros(len(ids), dtype=np.int64)
                at[use] = np.arange(len(use))
                both = np.zeros((len(use),) * 2, dtype=bool)
                both[at[left], at[right]] = both[at[right], at[left]] = True
                root = ids[use][linked_groups(both)]
                yield pd.DataFrame({"id": ids[use], "n": n[use].astype(np.int64), "root": root})

    return run


def vector_blocks(packed: DataFrame, groups: int, tile: int = TILE) -> DataFrame:
    """Blocks of the different vectors of each label and size, every vector in one of them.

    ``packed`` has ``id, label, size, vector, key``; equal vectors are kept
    once, with their smallest id and their number of copies.
    """
    kinds = packed.groupBy("label", "size", "key").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")
    )
    blocks = kinds.coalesce(groups).sortWithinPartitions("label", "size").mapInPandas(_blocks(tile), BLOCK)
    # the checkpoint fixes the numbers given to the blocks
    return blocks.withColumn("no", F.monotonically_increasing_id()).checkpoint()


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, tile: int = TILE) -> DataFrame:
    """Links of every row of (``id``, ``vector``, ``label``): ``id``, ``n_links``, ``component``.

    Only vectors of one label and size are compared.  Rows with a null label
    and vectors that are null, empty, zero or hold a null or non-finite
    component are linked with nothing.  Equal vectors are compared once, for
    all their copies.  ``component`` is the smallest id reachable over links.
    Every input row gives one row; rows that share an id are vectors of their
    own, so a row loaded twice is linked with its copy.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    # single precision vectors travel as such, and are compared in double precision
    kind = "f4" if vectors.schema["vector"].dataType.elementType == T.FloatType() else "f8"
    comparable = F.coalesce(
        F.col("label").isNotNull() & F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    fit = vectors.filter(comparable).select("id", F.col("label").cast("string").alias("label"), F.size("vector").alias("size"), "vector")
    packed = fit.mapInPandas(_packed(kind), "id long, label string, size int, vector binary, key binary")
    n_bytes = (fit.agg(F.sum("size")).first()[0] or 0) * np.dtype(kind).itemsize
    blocks = vector_blocks(packed, max(GROUPS, math.ceil(n_bytes / GROUP_BYTES)), tile)
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in ("label", "size", "n", "copies", "vectors", "no")])
    # of the two orders of a pair of blocks, either is taken about as often, which spreads the pairs over the tasks
    ahead, odd = F.col("no") < F.col("other_no"), (F.col("no") + F.col("other_no")) % 2 == 1
    once = (F.col("no") == F.col("other_no")) | ((F.col("no") != F.col("other_no")) & (ahead == odd))
    alike = (F.col("label") == F.col("other_label")) & (F.col("size") == F.col("other_size"))
    # this join reads the stored blocks again for each group instead of shuffling copies of them
    pairs = blocks.drop("keys", "first").join(others.hint("shuffle_replicate_nl"), alike & once)
    found = pairs.mapInPandas(_links(cosine, kind, tile), "id long, n long, root long").checkpoint()
    counts = found.groupBy(F.col("id").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("id", "root")).withColumnRenamed("id", "node")
    members = blocks.drop("vectors").mapInPandas(
        _members(tile), "node long, label string, size int, key binary, first long, copies long"
    )
    kinds = members.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "size", "key", "first",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("group"),
    ).checkpoint()
    kinds = kinds.join(kinds.groupBy("group").agg(F.min("first").alias("component")), "group")
    linked = packed.select("id", "label", "size", "key").join(kinds, ["label", "size", "key"]).select("id", "n_links", "component")
    alone = vectors.filter(~comparable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.unionByName(alone)


def similar_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found = similar_vectors(vectors.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector")))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
