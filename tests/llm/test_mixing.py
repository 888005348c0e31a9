"""Training mixes: exact quotas, repeats, odd rows and the distribution of the draws."""

import math

from pyspark.sql import functions as F

from quire.llm import mixing

DOCS = "doc_id long, source string, size long, shard string, words int"


def corpus(spark):
    sizes = {"a": 30, "b": 400, "c": 1000, None: 60}
    rows = [(i, s, 1 + i * 7 % 50, "x", 3) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame([*rows, (7, "b", None, "x", 3), (8, "a", 0, "x", 3), *rows[:5], (9, "b", 5000, "x", 3)], DOCS)


def test_targets_are_met_and_nothing_is_taken_too_often(spark):
    docs = corpus(spark)
    mix = mixing.mix_documents(docs, F.col("source"), F.col("size"), block_words=64, shard_blocks=32).cache()
    by_source = mix.groupBy("doc.source").agg(F.sum("words").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    total = docs.agg(F.sum("size")).first()[0]
    assert abs(sum(r["target"] for r in by_source) - total) < 1e-6
    weights, capped = {"a": 5, "b": 2, "c": 1, None: 5}, set()
    for r in by_source:
        assert abs(r["taken"] - r["target"]) <= 0.5
        if r["target"] == 3 * r["size"]:
            capped.add(r["source"])
    assert capped == {"a", None}
    shares = [r["target"] / weights[r["source"]] for r in by_source if r["source"] not in capped]
    assert math.isclose(*shares)
    used = mix.groupBy("doc").agg(F.sum("words").alias("taken"), F.first("size").alias("size"), F.count("*").alias("n")).collect()
    assert all(r["taken"] <= 3 * r["size"] * (2 if r["doc"]["source"] == "a" else 1) for r in used)
    assert sum(r["n"] for r in used if not r["size"]) == 2 and len(used) == docs.distinct().count()
    # every used document lies in one shard of the mix, and reruns agree
    assert mix.filter("(words > 0) <> (shard is not null)").isEmpty()
    again = mixing.mix_documents(docs.repartition(5), F.col("source"), F.col("size"), block_words=64, shard_blocks=32)
    assert again.exceptAll(mix).isEmpty() and mix.exceptAll(again).isEmpty()
    order = mixing.in_training_order(mix)
    assert order.count() == mix.filter("words > 0").count()


def test_shards_take_exact_disjoint_blocks(spark):
    quotas = [500, 0, 37, 1, 260]
    sources = spark.createDataFrame(list(enumerate(quotas)), "number int, blocks long")
    for shards in (1, 2, 13):
        blocks = mixing._dealt_blocks(sources, shards).toPandas()
        assert sorted(zip(blocks["number"], blocks["rank"])) == [(s, i) for s, n in enumerate(quotas) for i in range(n)]
        sizes = blocks.groupby("shard").size()
        assert len(sizes) == shards and sizes.max() - sizes.min() <= 4


def test_draws_follow_the_hypergeometric_distribution(spark):
    pool, marked, drawn, n = 40, 15, 12, 20_000
    draws = spark.range(n).select(mixing.hypergeometric(F.lit(pool), F.lit(marked), F.lit(drawn), (F.col("id") + 0.5) / n).alias("x"))
    found = {r["x"]: r["count"] / n for r in draws.groupBy("x").count().collect()}
    for x in range(13):
        chance = math.comb(marked, x) * math.comb(pool - marked, drawn - x) / math.comb(pool, drawn)
        assert abs(found.get(x, 0) - chance) < 2 / n
    sure = [mixing.hypergeometric(*map(F.lit, v), F.lit(0.7)).alias("x") for v in ((9, 9, 4), (9, 2, 9), (9, 0, 4), (9, 3, 0))]
    assert [spark.range(1).select(c).first()["x"] for c in sure] == [4, 2, 0, 0]


def test_an_empty_table_and_empty_texts(spark):
    docs = corpus(spark)
    assert mixing.mix_documents(docs.filter("false"), F.col("source"), F.col("size")).count() == 0
    empty = mixing.mix_documents(docs.withColumn("size", F.lit(None)), F.col("source"), F.col("size"))
    assert empty.filter("words = 0 and shard is null and target = 0").count() == docs.count()
    texts = spark.createDataFrame([(" a b\tc\n",), ("",), (None,), ("x " * 100_000,)], "text string")
    assert [r[0] for r in texts.select(mixing.word_count(F.col("text"))).collect()] == [2, 0, 0, 100_000]
