"""A training mix with a given weight for every source.

Each source gets a target in words.  Its documents, in random order and
repeated if need be, form one long stream that is cut off at the target and
divided into blocks.  Which shard of the output gets how many blocks of which
source is drawn down a tree: the block quotas of a range of shards are split
between its two halves by multivariate hypergeometric draws, as if the blocks
were dealt at random, so every quota stays exact.  Shards then take disjoint
blocks of each permuted stream and shuffle their documents locally.

Sources are categories: their sizes are handled in a single row, which suits
up to about ten thousand of them.  Documents are never gathered by source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from quire.operators.ordering import running_sum
from quire.session import ensure_checkpoint_dir

#: Weights of the sources in alphabetical order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: A source is used at most this many times.
MAX_REPEATS = 3
BLOCK_WORDS = 1 << 14
SHARD_BLOCKS = 1 << 10
SEED = 11

#: Words of one stretch of the random order; no task holds more of a source than a few of these.
_STRETCH = 1 << 18
_PRIME = (1 << 31) - 1


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def hypergeometric(pool: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """Marked items among ``drawn`` ones of a pool, for a uniform random number ``u``.

    Walks from the most likely number outwards, in relative weights, until
    ``u`` of their sum is used up.  Numbers more than 12 standard deviations
    away are left out (chance below 1e-30).
    """

    def walk(p: Column, up: bool, rest: Column) -> Column:
        """Weights on one side of the mode: their sum, and the step where ``rest`` is used up."""
        others = p["pool"] - p["marked"] - p["drawn"]

        def step(at: Column, i: Column) -> Column:
            k = p["mode"] + i - 1 if up else p["mode"] - i + 1
            ratio = (
                (p["marked"] - k) * (p["drawn"] - k) / ((k + 1) * (others + k + 1))
                if up
                else k * (others + k) / ((p["marked"] - k + 1) * (p["drawn"] - k + 1))
            )
            return _let(
                at["weight"] * ratio,
                lambda w: F.struct(
                    w.alias("weight"),
                    (at["sum"] + w).alias("sum"),
                    F.when((at["sum"] < rest) & (w > 0), i).otherwise(at["steps"]).alias("steps"),
                ),
            )

        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("steps"))
        return F.aggregate(F.sequence(F.lit(1).cast("long"), p["reach"]), start, step)

    def draw(p: Column) -> Column:
        def choose(both: Column) -> Column:
            rest = p["u"] * (both["up"] + both["down"] + 1) - 1
            return (
                F.when(rest <= 0, p["mode"])
                .when(rest <= both["up"], p["mode"] + walk(p, True, rest)["steps"])
                .otherwise(p["mode"] - walk(p, False, rest - both["up"])["steps"])
            )

        sums = F.struct(
            walk(p, True, F.lit(0.0))["sum"].alias("up"), walk(p, False, F.lit(0.0))["sum"].alias("down")
        )
        return _let(sums, choose)

    share = marked / pool
    spread = F.sqrt(drawn * share * (1 - share) * (pool - drawn) / F.greatest(pool - 1, F.lit(1)))
    values = F.struct(
        *[c.cast("double").alias(n) for c, n in ((pool, "pool"), (marked, "marked"), (drawn, "drawn"), (u, "u"))],
        F.floor((drawn + 1) * ((marked + 1) / (pool + 2))).cast("double").alias("mode"),
        F.ceil(12 * spread + 12).cast("long").alias("reach"),
    )
    return F.when((marked == 0) | (drawn == 0), F.lit(0)).otherwise(_let(values, draw)).cast("long")


def source_targets(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MAX_REPEATS
) -> DataFrame:
    """Words to take of every source: ``number``, ``source``, ``source_size``, ``target``.

    ``sized`` has columns ``source`` and ``size``.  The sources share the sum
    of all sizes by weight.  None gets more than ``most`` times its size; what
    it can't take is shared by the others, again by weight.  Sources are
    numbered in code-point order, null last.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", F.get(cycle, F.col("number") % len(weights)))
        .withColumn("room", most * F.col("source_size"))
    )
    # the share of one weight, if exactly the sources that fill up earlier are full; the right one is the largest
    earlier = Window.orderBy(F.col("room") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    return (
        sources.withColumn("share", share)
        .withColumn("share", F.max("share").over(everything))
        .select(
            "number",
            "source",
            "source_size",
            F.least(F.col("room").cast("double"), F.col("weight") * F.col("share")).alias("target"),
        )
    )


def _dealt_blocks(sources: DataFrame, shards: int) -> DataFrame:
    """Shard of every block: ``number`` of the source, ``rank`` of the block in its permuted order, ``shard``."""
    quotas = F.transform(F.array_sort(F.collect_list(F.struct("number", "blocks"))), lambda s: s["blocks"])
    nodes = sources.agg(quotas.alias("quotas")).select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas", F.transform("quotas", lambda _: F.lit(0).cast("long")).alias("first")
    )
    for level in range(math.ceil(math.log2(shards))):
        if level % 8 == 7:
            nodes = nodes.repartition("low")
        nodes = nodes.select(F.explode(_split(shards)).alias("n")).select("n.*").filter("low < high")
    parts = nodes.select(F.col("low").alias("shard"), F.posexplode(F.arrays_zip("quotas", "first")).alias("number", "part"))
    ranks = F.sequence(F.col("part.first"), F.col("part.first") + F.col("part.quotas") - 1)
    return parts.filter("part.quotas > 0").select("number", "shard", F.explode(ranks).alias("rank"))


def _split(shards: int) -> Column:
    """The two halves of a range of shards, with the quotas dealt between them at random."""
    low, high, quotas, first = (F.col(c) for c in ("low", "high", "quotas", "first"))
    middle = F.floor((low + high + 1) / 2).cast("int")
    pool = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
    wanted = F.floor(pool * (middle - low) / (high - low)).cast("long")

    def deal(at: Column, q: Column) -> Column:
        u = _uniform(F.lit(SEED), low, high, F.size(at["taken"]))
        return _let(
            hypergeometric(at["pool"], q, at["wanted"], u),
            lambda n: F.struct(
                (at["pool"] - q).alias("pool"),
                (at["wanted"] - n).alias("wanted"),
                F.concat(at["taken"], F.array(n)).alias("taken"),
            ),
        )

    start = F.struct(pool.alias("pool"), wanted.alias("wanted"), F.array().cast("array<bigint>").alias("taken"))

    def halves(taken: Column) -> Column:
        left = F.struct(low.alias("low"), middle.alias("high"), taken.alias("quotas"), first.alias("first"))
        right = F.struct(
            middle.alias("low"),
            high.alias("high"),
            F.zip_with(quotas, taken, lambda q, n: q - n).alias("quotas"),
            F.zip_with(first, taken, lambda f, n: f + n).alias("first"),
        )
        return F.array(left, right)

    both = _let(F.aggregate(quotas, start, deal, lambda at: at["taken"]), halves)
    same = F.struct(low.alias("low"), high.alias("high"), quotas.alias("quotas"), first.alias("first"))
    return F.when(high - low > 1, both).otherwise(F.array(same))


def mix_documents(
    docs: DataFrame,
    source: Column,
    size: Column,
    weights: Sequence[float] = WEIGHTS,
    most: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
) -> DataFrame:
    """Draw a mix of ``docs`` that meets the target of every source.

    Returns one row per use of a document: the input row as ``doc``, its
    ``size``, ``source_size`` and ``target``, the ``repeat`` (from 0), the
    ``words`` taken, the ``shard`` and the ``place`` in the shard's order.
    All words are taken except of the document in which a source reaches its
    target; that one is cut there.  A document that the mix doesn't use has
    one row of 0 words without a shard, as have empty ones.

    A null size counts as 0, and null is a source of its own.  The order is
    random but fixed by the columns of a row (maps and variants apart), so
    reruns agree; equal rows may be used differently often.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    hashed = [f.name for f in docs.schema if not isinstance(f.dataType, MapType | VariantType)]
    held = docs.select(
        F.struct("*").alias("doc"),
        source.alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *[F.col(f"`{c}`") for c in hashed]), 1).alias("key"),
    )
    sources = source_targets(held, weights, most)
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn("blocks", F.ceil(F.col("quota") / block_words)).checkpoint()
    total = sources.agg(F.sum("blocks").alias("blocks"), F.sum("source_size").alias("words")).first()
    shards = max(1, math.ceil((total["blocks"] or 0) / shard_blocks))

    numbered = held.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # the random order is cut into stretches, so that no task holds a whole source
    stretches = max(1, math.ceil((total["words"] or 0) / _STRETCH))
    placed = running_sum(numbered, ["number"], "key", ["key"], F.col("size"), "end", block_size=((1 << 63) - 1) // stretches)
    start = F.col("end") - F.col("size") + F.col("repeat") * F.col("source_size")
    passes = F.ceil(F.col("quota") / F.greatest("source_size", F.lit(1)))
    repeats = F.sequence(F.lit(0).cast("long"), F.greatest(passes - 1, F.lit(0)))
    uses = (
        placed.withColumn("repeat", F.explode(repeats))
        .withColumn("words", F.greatest(F.least("size", F.col("quota") - start), F.lit(0)))
        .filter("words > 0 or repeat = 0")
        # blocks of a source in another order: the prime is larger than their number
        .withColumn("block", F.when(F.col("words") > 0, F.floor(start / block_words)))
        .withColumn("rank", F.pmod(F.col("block") * _PRIME + F.xxhash64("number") % _PRIME, F.col("blocks")))
    )
    return uses.join(_dealt_blocks(sources, shards), ["number", "rank"], "left").select(
        "doc", "size", "source_size", "target", "repeat", "words", "shard", F.xxhash64("key", "repeat").alias("place")
    )


def in_training_order(mix: DataFrame) -> DataFrame:
    """The used documents of a mix, shard by shard, each shard in its own random order."""
    return mix.filter("shard is not null").repartition("shard").sortWithinPartitions("shard", "place")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    sized = sized.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    mix = mix_documents(sized, F.col("source"), F.col("words"))
    return (
        mix.groupBy(F.col("doc.row").alias("row"))
        .agg(
            F.first("doc.doc_id").alias("doc_id"),
            *[F.first(c).alias(c) for c in ("size", "source_size", "target")],
            F.sum("words").alias("taken"),
        )
        .drop("row")
    )
