"""Near-duplicate documents by sets of five-word shingles.

Candidates come from an LSH forest.  Every document has a MinHash signature,
and several trees order all documents by different stretches of it.  In each
order a document meets the neighbours with which it shares a prefix; in a
crowded region only those with the longest common prefix, so that the depth
of comparison follows the density of the region.  The other members of a
crowded region meet afterwards, tile by tile, so that crowding costs time but
no link.  Documents whose signatures agree well enough form a cluster of
candidates.

Links are then confirmed on the full shingle sets: all pairs of a cluster are
compared, large clusters tile by tile.  Documents with equal sets are
represented by one of them throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.arrays import encoded, linked_groups, mix, prefix_sums, slices, span_hash, whole_groups
from quire.llm.components import connected_components
from quire.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 85
DEPTH = 4
SIGNATURE = 64
#: Chance at most that two documents just similar enough share the first value of no tree.
MISSED = 3e-7
#: Neighbours met in a crowded region of a tree, and size of its tiles.
NEIGHBOURS = 2048
TILE = 128
TILE_PAIR = ["tree", "value", "tile_a", "tile_b"]
#: A row's id (0 where it is null, then ``unnamed``) and the hash of its text, in order of precedence.
KEY = ["unnamed", "id", "version"]

_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def tree_count(similarity: int) -> int:
    """Trees needed so that documents of this similarity (in percent) meet in one of them."""
    return next(t for t in range(1, SIGNATURE + 1) if (1 - similarity / 100) ** t <= MISSED or t == SIGNATURE)


def candidate_share(similarity: int) -> float:
    """Share of equal signature values from which two documents are candidates.

    It lies 5.6 standard deviations below the share expected at ``similarity`` percent.
    """
    expected = similarity / 100
    return expected - 5.6 * (expected * (1 - expected) / SIGNATURE) ** 0.5


def shingle_sets(raw: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; letters A-Z count as a-z."""
    out: list[np.ndarray] = []
    for a, b in slices(raw):
        data = np.frombuffer((b" ".join(raw[a:b]) + b" ").translate(_TO_LOWER), dtype=np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edge = np.flatnonzero(np.diff(np.r_[True, space].astype(np.int8)))
        starts, ends = edge[0::2], edge[1::2]
        words = span_hash(prefix_sums(data), starts, ends)
        # hash of SHINGLE_WORDS words from each word on; the last ones of a text are cut off below
        run = np.zeros(len(words), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            run[: len(words) - k] += mix(words[k:], k + 1)
        run = mix(run)
        text_ends = np.cumsum([len(t) + 1 for t in raw[a:b]])
        bounds = np.r_[0, np.searchsorted(starts, text_ends)]
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= SHINGLE_WORDS:
                out.append(np.unique(run[first : last - SHINGLE_WORDS + 1]))
            elif last > first:
                part = sum(mix(words[i : i + 1], i - first + 1) for i in range(first, last))
                out.append(mix(part, int(last - first)))
            else:
                out.append(np.zeros(0, dtype=np.uint64))
    return out


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest value of each set under SIGNATURE random orders; all sets have members."""
    flat = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), SIGNATURE), dtype=np.uint32)
    for k in range(SIGNATURE):
        factor = mix(np.array([k], dtype=np.uint64), 99) | np.uint64(1)
        out[:, k] = np.minimum.reduceat(flat * factor, first) >> np.uint64(32)
    return out


def _sketch(trees: int):
    # every tree starts with a value of its own
    places = (np.arange(trees)[:, None] + SIGNATURE // DEPTH * np.arange(DEPTH)) % SIGNATURE

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(encoded(batch["text"]))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            filled = np.flatnonzero(sizes)
            out = pd.DataFrame({**{k: batch[k] for k in KEY}, "n_shingles": sizes, "h1": 0, "h2": 0, "orders": None, "signature": None})
            if len(filled):
                some = [sets[i] for i in filled]
                flat, first = np.concatenate(some), np.cumsum([0, *map(len, some[:-1])])
                for name, seed in (("h1", 1), ("h2", 2)):
                    whole = np.zeros(len(sets), dtype=np.int64)
                    whole[filled] = np.add.reduceat(mix(flat, seed), first).view(np.int64)
                    out[name] = whole
                signatures = _signatures(some)
                orders, short = np.empty(len(sets), dtype=object), np.empty(len(sets), dtype=object)
                for i, row in zip(filled, signatures):
                    orders[i] = [key.tobytes() for key in row[places].astype(">u4")]
                    short[i] = row.astype(np.uint8).tobytes()
                out["orders"], out["signature"] = orders, short
            yield out

    return run


def _agreeing(share: float):
    """A function that links those of the given documents whose signatures agree."""

    def links(ids: np.ndarray, signatures: list[bytes]) -> pd.DataFrame:
        s = np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(len(ids), SIGNATURE)
        if len(ids) <= 32:
            agree = (s[:, None, :] == s[None, :, :]).sum(axis=2)
        else:
            agree = np.zeros((len(ids), len(ids)), dtype=np.uint8)
            for k in range(SIGNATURE):
                agree += s[:, k][:, None] == s[:, k][None, :]
        label = linked_groups(agree >= share * SIGNATURE)
        joined = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[joined], "b": ids[label[joined]]})

    return links


def _neighbour_links(share: float, neighbours: int):
    """Links between neighbours in one region of a tree."""
    links = _agreeing(share)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_key, ids, signatures = None, [], []
        for batch in batches:
            out = []
            region = batch["tree"].astype(str).str.cat(batch["order_key"].map(lambda k: k[:4].hex()))
            for key, i, signature in zip(region, batch["id"], batch["signature"]):
                if key != held_key or len(ids) >= 2 * neighbours:
                    if len(ids) > 1:
                        out.append(links(np.array(ids), signatures))
                    # in a crowded region the latest documents stay as neighbours of the next ones
                    keep = neighbours if key == held_key else 0
                    ids, signatures = ids[len(ids) - keep :], signatures[len(signatures) - keep :]
                    held_key = key
                ids.append(i)
                signatures.append(signature)
            if out:
                yield pd.concat(out, ignore_index=True)
        if len(ids) > 1:
            yield links(np.array(ids), signatures)

    return run


def _tile_links(share: float):
    """Links within two tiles of a crowded region."""
    links = _agreeing(share)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, TILE_PAIR):
            for rows in batch.groupby(TILE_PAIR, sort=False).indices.values():
                yield links(batch["id"].to_numpy()[rows], batch["signature"].to_numpy()[rows].tolist())

    return run


def _candidate_links(nodes: DataFrame, share: float, neighbours: int) -> DataFrame:
    """Links between all documents that share a region of some tree and whose signatures agree.

    ``nodes`` has ``id``, ``signature`` and ``orders``.  A region that is not
    crowded stays in one task; a crowded one may be cut anywhere, since its
    tiles are compared as well.
    """
    trees = nodes.select("id", "signature", F.posexplode("orders").alias("tree", "order_key"))
    trees = trees.withColumn("value", F.substring("order_key", 1, 4))
    tiles = F.ceil(F.count("*") / neighbours).cast("int").alias("tiles")
    crowded = trees.groupBy("tree", "value").agg(tiles).filter("tiles > 1").checkpoint()

    cut = F.when(F.col("tiles").isNotNull(), F.struct("order_key", "id")).otherwise(
        F.struct(F.col("value").alias("order_key"), F.lit(0).cast("long").alias("id"))
    )
    sorted_rows = (
        trees.join(crowded, ["tree", "value"], "left")
        .withColumn("cut", cut)
        .repartitionByRange("tree", "cut")
        .sortWithinPartitions("tree", "order_key", "id")
        .select("id", "signature", "tree", "order_key")
    )
    near = sorted_rows.mapInPandas(_neighbour_links(share, neighbours), "a long, b long")

    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    rest = (
        trees.join(crowded, ["tree", "value"])
        .select("id", "signature", "tree", "value", own.alias("tile"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .filter("tile <> other")
        .select("id", "signature", "tree", "value", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"))
        .repartition(*TILE_PAIR)
        .sortWithinPartitions(*TILE_PAIR)
    )
    return near.unionByName(rest.mapInPandas(_tile_links(share), "a long, b long"))


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    values = values[counts > 1]
    out = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for a in range(0, len(values), 1 << 14):
        part = values[a : a + (1 << 14)]
        member = np.zeros((len(sets), len(part)), dtype=np.float32)
        for row, s in enumerate(sets):
            inside = s[np.searchsorted(s, part[0]) : np.searchsorted(s, part[-1], side="right")]
            at = np.searchsorted(part, inside)
            member[row, at[part[at] == inside]] = 1
        out += member @ member.T
    return out


def _confirm(similarity: int):
    group_key = ["cluster", "tile_a", "tile_b"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # a row that was loaded several times is compared once
        single = (batch.drop_duplicates([*group_key, "id"]) for batch in batches)
        for batch in whole_groups(single, group_key):
            batch = batch.drop_duplicates([*group_key, "id"], ignore_index=True)
            sets = shingle_sets(encoded(batch["text"]))
            out = []
            for rows in batch.groupby(group_key, sort=False).indices.values():
                group = [sets[i] for i in rows]
                n = np.array([len(s) for s in group])
                shared = _shared(group)
                label = linked_groups(100 * shared >= similarity * (n[:, None] + n[None, :] - shared))
                ids = batch["id"].to_numpy()[rows]
                joined = label != np.arange(len(rows))
                out.append(pd.DataFrame({"a": ids[joined], "b": ids[label[joined]]}))
            yield pd.concat(out, ignore_index=True)

    return run


def _keys(id_col: str, text_col: str) -> list[Column]:
    number = F.col(id_col).cast("long")
    return [
        number.isNull().alias("unnamed"),
        F.coalesce(number, F.lit(0)).alias("id"),
        F.xxhash64(F.col(text_col)).alias("version"),
    ]


def _grouped_rows(
    docs: DataFrame, id_col: str, text_col: str, similarity: int, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Every row's KEY, ``row`` number, ``n_shingles`` and ``lead``.

    ``lead`` is the KEY and row number of the first row of the row's group, by
    id, text hash and row number; it is null for texts without shingles.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(*_keys(id_col, text_col), F.col(text_col).alias("text"))
    sketches = (
        named.mapInPandas(
            _sketch(tree_count(similarity)),
            "unnamed boolean, id long, version long, n_shingles long, h1 long, h2 long, orders array<binary>, signature binary",
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    content = ["h1", "h2", "n_shingles"]
    firsts = sketches.filter("n_shingles > 0").groupBy(*content).agg(F.min(F.struct(*KEY, "row")).alias("first"))
    # the checkpoint fixes the numbers given to the distinct sets
    kept = firsts.withColumn("node", F.monotonically_increasing_id()).checkpoint()

    nodes = sketches.select("row", "signature", "orders").join(
        kept.select(F.col("first.row").alias("row"), F.col("node").alias("id")), "row"
    )
    clusters = connected_components(_candidate_links(nodes, candidate_share(similarity), neighbours))
    roots = clusters.select(F.col("component").alias("id"), "component").distinct()
    clusters = clusters.unionByName(roots).checkpoint()
    tiles = clusters.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = (
        clusters.join(tiles, "component")
        .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
        .withColumnRenamed("id", "node")
        .join(kept.select("node", *[F.col("first")[k].alias(k) for k in KEY]), "node")
    )
    members = (
        named.join(placed, KEY)
        .select(F.col("node").alias("id"), "text", F.col("component").alias("cluster"), "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select("id", "text", "cluster", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"))
    )
    group = ["cluster", "tile_a", "tile_b"]
    links = members.repartition(*group).sortWithinPartitions(*group).mapInPandas(_confirm(similarity), "a long, b long")
    found = connected_components(links).withColumnRenamed("id", "node")
    groups = kept.join(found, "node", "left").select(*content, "first", F.coalesce("component", "node").alias("component")).checkpoint()
    leads = groups.groupBy("component").agg(F.min("first").alias("lead"))
    leads = groups.join(leads, "component").select(*content, "lead").checkpoint()
    return sketches.select(*KEY, "row", *content).join(leads, content, "left").select(*KEY, "row", "n_shingles", "lead")


def _is_lead() -> Column:
    return F.coalesce(F.col("row") == F.col("lead.row"), F.lit(True))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: int = SIMILARITY,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Near-duplicate group of every row: ``id``, ``n_shingles``, ``component``, ``kept``.

    Two texts are linked when their sets share at least ``similarity`` percent
    of their union; ``component`` is the smallest id reachable over links, the
    row's own included, and null if no row of the group has an id.  ``kept``
    marks exactly one row of each group: the first by id, nulls last, then by
    the hash of the text.  Null, empty and blank texts have no shingles, are
    linked with nothing and are all kept.  Ids are integers and may repeat.
    ``neighbours`` is the number of documents from which a region of the
    forest counts as crowded; it changes the work, not the result.
    """
    own = F.when(~F.col("unnamed"), F.col("id"))
    lead = F.when(~F.col("lead.unnamed"), F.col("lead.id"))
    return _grouped_rows(docs, id_col, text_col, similarity, neighbours).select(
        own.alias("id"),
        "n_shingles",
        F.when(F.col("lead").isNull(), own).otherwise(lead).alias("component"),
        _is_lead().alias("kept"),
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one that :func:`near_duplicates` marks.

    Of rows equal in id and text the one whose columns have the smallest hash stays.
    """
    again = F.struct(*KEY) == F.struct(*[F.col("lead")[k] for k in KEY])
    extra = (
        _grouped_rows(docs, id_col, text_col, similarity)
        .filter(~_is_lead())
        .select(*KEY, again.alias("again"))
        .distinct()
        .checkpoint()
    )
    held = docs.select(F.struct("*").alias("held"), *_keys(id_col, text_col))
    out = held.join(extra, KEY, "left_anti").select("held")
    repeated = extra.filter("again")
    if not repeated.isEmpty():
        one = F.min_by("held", F.xxhash64(F.to_json("held"))).alias("held")
        out = out.unionByName(held.join(repeated, KEY, "left_semi").groupBy(*KEY).agg(one).select("held"))
    return out.select("held.*")
