"""Exact search for the vectors with the largest inner products.

With one more component, chosen so that all data vectors get the same length,
the largest inner product belongs to the nearest vector.  Data and queries are
grouped by their nearest pivot.  From the radius of each group of queries and
the smallest pivot distances of the data follows a bound within which all
answers of the group lie; only data within the bound are copied to it.  Groups
whose bound leaves out little share one copy of the data instead.  Groups are
solved tile by tile, and the best of all tiles are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.arrays import whole_groups
from quire.llm.vectors import by_tile, stacked, usable
from quire.session import ensure_checkpoint_dir

#: Pivots are this many data vectors, chosen by a hash of their id.
PIVOTS = 16
TILE = 2048
#: Share of the data within the bound of a group from which it joins the groups that see all data.
OPEN_SHARE = 0.5
#: The region of these groups.
OPEN = -1
EXACT = 2.0**53


def _distances(points: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    whole = np.column_stack([points, extra])
    square = (whole**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * whole @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _tile_best(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["region", "tile", "other"]
        for batch in whole_groups(batches, keys):
            out = []
            for at in batch.groupby(keys, sort=False).indices.values():
                rows = batch.iloc[at].sort_values("id")
                asks = rows["asks"].to_numpy()
                if asks.all() or not asks.any():
                    continue
                ids, values = rows["id"].to_numpy(), stacked(rows["vector"])
                q, x = values[asks], values[~asks]
                bound = np.abs(q).max() * np.abs(x).max() * q.shape[1]
                score = q @ x.T if bound < EXACT else q.astype(np.int64) @ x.astype(np.int64).T
                for i, own in enumerate(ids[asks]):
                    line = score[i]
                    cut = np.partition(line, -(k + 1))[-(k + 1)] if len(line) > k + 1 else line.min()
                    near = np.flatnonzero(line >= cut)
                    near = near[ids[~asks][near] != own]
                    near = near[np.argsort(-line[near], kind="stable")][:k]
                    out.append(pd.DataFrame({"query_id": own, "id": ids[~asks][near], "score": line[near].astype(np.int64)}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query: ``query_id``, ``rank``, ``id``, ``score``.

    Both tables have ``id`` and ``vector``, whole numbers as doubles.  Ids name
    one vector each; a row loaded several times counts once.  A query is not
    compared with the vector of its own id.  Ties go to the smaller id.  Vectors that are null, empty or hold a null or non-finite
    component take no part; only vectors of one size are compared.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            arrays = [np.asarray(v, dtype=np.float64) for v in batch["vector"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "size": [len(a) for a in arrays],
                    "norm": [float(a @ a) for a in arrays],
                    "vector": [a.tobytes() for a in arrays],
                }
            )

    def prepared(table: DataFrame) -> DataFrame:
        fit = table.filter(F.col("id").isNotNull() & usable(F.col("vector"))).select("id", "vector")
        packed = fit.mapInPandas(pack, "id long, size int, norm double, vector binary")
        return packed.dropDuplicates(["id", "vector"]).checkpoint()

    data, asked = prepared(vectors), prepared(queries)
    results = []
    for size in [s["size"] for s in asked.select("size").distinct().collect()]:
        tiles = placed_rows(data.filter(F.col("size") == size), asked.filter(F.col("size") == size), k)
        if tiles is not None:
            best_of = by_tile(tiles, ["region", "tile", "other"]).mapInPandas(_tile_best(k), "query_id long, id long, score long")
            results.append(best_of)
    best = spark.createDataFrame([], "query_id long, id long, score long")
    for part in results:
        best = best.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def placed_rows(data: DataFrame, asked: DataFrame, k: int) -> DataFrame | None:
    """Every query and every vector in each tile where it is needed; None without data.

    Both tables have ``id, norm, vector`` (packed, of one size).
    """
    top = data.agg(F.max("norm")).collect()[0][0] or 0.0
    sample = data.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    if sample.empty:
        return None
    pivots = np.column_stack([stacked(sample["vector"]), np.sqrt(np.maximum(top - sample["norm"], 0))])

    def summarise(is_query: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    extra = np.zeros(len(batch)) if is_query else np.sqrt(np.maximum(top - batch["norm"], 0))
                    far = _distances(stacked(batch["vector"]), extra, pivots)
                    nearest = pd.DataFrame({"region": far.argmin(1), "distance": far.min(1)}).sort_values("distance")
                    groups = nearest.groupby("region")["distance"]
                    yield pd.DataFrame(
                        {"n": groups.size(), "radius": groups.max(), "closest": groups.apply(lambda d: d.head(k + 1).tolist())}
                    ).reset_index()

        return run

    shape = "region int, n long, radius double, closest array<double>"
    closest = F.slice(F.array_sort(F.flatten(F.collect_list("closest"))), 1, k + 1).alias("closest")
    summary = lambda table, is_query: (
        table.mapInPandas(summarise(is_query), shape).groupBy("region").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"), closest).toPandas()
    )
    held, wanted = summary(data, False), summary(asked, True)
    between = _distances(pivots[:, :-1], pivots[:, -1], pivots)
    bounds = {}
    for region, radius in zip(wanted["region"], wanted["radius"]):
        reach = np.sort([radius + between[region, r] + d for r, near in zip(held["region"], held["closest"]) for d in near])
        bounds[region] = (radius, reach[k] if len(reach) > k else np.inf)

    def needed(far: np.ndarray, region: int) -> np.ndarray:
        """Which vectors, given by their pivot distances, can be an answer in a group of queries."""
        radius, reach = bounds[region]
        nearest = far.argmin(1)
        gap = np.maximum(2 * between[region, nearest], 1e-12)
        plane = np.where(nearest == region, 0, (far[:, region] ** 2 - far.min(1) ** 2) / gap)
        return np.maximum(far[:, region] - radius, plane) <= reach + 1e-6 * (1 + reach)

    def data_distances(batch: pd.DataFrame) -> np.ndarray:
        return _distances(stacked(batch["vector"]), np.sqrt(np.maximum(top - batch["norm"], 0)), pivots)

    def count_needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = data_distances(batch)
                yield pd.DataFrame({"region": list(bounds), "n": [int(needed(far, r).sum()) for r in bounds]})

    total = int(held["n"].sum())
    counts = data.mapInPandas(count_needed, "region int, n long").groupBy("region").agg(F.sum("n").alias("n")).toPandas()
    open_regions = set(counts["region"][counts["n"] > OPEN_SHARE * total])
    asking: dict[int, int] = {}
    for region, n in zip(wanted["region"], wanted["n"]):
        group = OPEN if region in open_regions else region
        asking[group] = asking.get(group, 0) + int(n)
    query_tiles = {group: -(-n // TILE) for group, n in asking.items()}
    data_tiles = -(-total // TILE)
    columns = ["region", "tile", "other", "asks", "id", "vector"]

    def place(is_query: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                if is_query:
                    nearest = _distances(stacked(batch["vector"]), np.zeros(len(batch)), pivots).argmin(1)
                    home = np.where(np.isin(nearest, list(open_regions)), OPEN, nearest)
                else:
                    far = data_distances(batch)
                mixed = batch["id"].to_numpy() * 2654435761 % 2**31
                for group, tiles in query_tiles.items():
                    if is_query:
                        use = home == group
                    else:
                        use = np.ones(len(batch), dtype=bool) if group == OPEN else needed(far, group)
                    own = mixed[use] % (tiles if is_query else data_tiles)
                    for t in range(data_tiles if is_query else tiles):
                        part = batch[use].assign(region=group, asks=is_query)
                        part["tile"], part["other"] = (own, t) if is_query else (t, own)
                        yield part[columns]

        return run

    rows = "region int, tile long, other long, asks boolean, id long, vector binary"
    return data.mapInPandas(place(False), rows).unionByName(asked.mapInPandas(place(True), rows))


def nearest_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by inner product of components in steps of 1/256."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").filter(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = table.select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = nearest_vectors(vectors, vectors.filter(F.col("id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
