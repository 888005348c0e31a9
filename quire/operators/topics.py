"""Topic dictionaries and dictionary lookups.

A dictionary maps topics to patterns: words, phrases joined with '_' (which
match a compounded token) or globs with '*' and '?'.  Matching is against
the whole token, case-insensitively.

Lookups never join tokens to every pattern.  Patterns are first resolved
against the distinct vocabulary (those with wildcards only where a word holds
their literal letters) to one row per matching word holding the ids of its topics; tokens then meet that small table in a single equi-join,
and one aggregation per unit counts the total and every topic's hits at
once.  A word listed under two topics therefore never duplicates tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import glob_to_regex, trim_white_space, words

# A run of the characters a word can hold, '_' excepted.
SINGLE_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

MAX_TOPICS = 2_000
#: Letters of a wildcard pattern that are looked up in the index of word parts.
PART = 4


def build_dictionary(topic_terms: DataFrame) -> DataFrame:
    """``dictionary, topic, pattern, is_glob, is_phrase`` with clean, distinct patterns."""
    pattern = F.lower(trim_white_space("pattern"))
    return (
        topic_terms.select("dictionary", "topic", pattern.alias("pattern"))
        .filter(F.col("pattern") != "")
        .dropDuplicates(["dictionary", "topic", "pattern"])
        .withColumn("is_glob", F.col("pattern").rlike(r"[*?]"))
        .withColumn("is_phrase", F.col("pattern").contains("_"))
    )


@dataclass(frozen=True)
class Topics:
    """The bounded list of ``(dictionary, topic)`` pairs."""

    names: list[tuple[str, str]]

    def index(self, dictionary: str, topic: str) -> int:
        return self.names.index((dictionary, topic))


def load_topics(dictionary: DataFrame) -> Topics:
    """Read the topic names to the driver; they are bounded."""
    names = [
        (r["dictionary"], r["topic"])
        for r in dictionary.select("dictionary", "topic").distinct().limit(MAX_TOPICS + 1).collect()
    ]
    if len(names) > MAX_TOPICS:
        raise ValueError(f"more than {MAX_TOPICS} topics")
    return Topics(sorted(names))


def _topic_index(topics: Topics, dictionary: Column, topic: Column) -> Column:
    expr = None
    for i, (d, t) in enumerate(topics.names):
        cond = (dictionary == F.lit(d)) & (topic == F.lit(t))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr if expr is not None else F.lit(None).cast("int")


def _parts(text: Column) -> Column:
    """Distinct runs of 0 to PART characters of a text."""

    def runs(letters: Column) -> Column:
        def of_length(n: int) -> Column:
            return F.transform(letters, lambda c, i: F.concat(c, *[F.get(letters, i + k) for k in range(1, n)]))

        found = F.concat(F.array(F.lit("")), *[of_length(n) for n in range(1, PART + 1)])
        return F.array_distinct(F.array_compact(found))

    # a one-element array lets the letters be split once
    return F.element_at(F.transform(F.array(F.split(text, "")), runs), 1)


def glob_matches(words_: DataFrame, globs: DataFrame) -> DataFrame:
    """Rows of ``words_`` (with ``_key``) joined to the rows of ``globs`` whose ``pattern`` matches the key.

    Both ends of a word are marked.  The first letters of a pattern's longest
    stretch without a wildcard are looked up among the parts of all words, and
    only the pairs found are compared in full.  Any number of patterns will do.
    """
    ends = lambda text: F.concat(F.lit("^"), text, F.lit("$"))
    stretches = F.split(ends(F.col("pattern")), "[*?]+")
    longest = F.array_max(F.transform(stretches, lambda s: F.struct(F.length(s).alias("n"), s.alias("s"))))["s"]
    like = F.translate(F.regexp_replace("pattern", r"([%_\\])", r"\\$1"), "*?", "%_")
    indexed = globs.select("*", F.substring(longest, 1, PART).alias("_part"), like.alias("_like"))
    parts = words_.select("*", F.explode(_parts(ends(F.col("_key")))).alias("_part"))
    return parts.join(indexed, "_part").filter(F.like("_key", F.col("_like"))).drop("_part", "_like")


def pattern_matches(vocabulary: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``word, dictionary, topic, pattern`` for every vocabulary word matching a pattern.

    Exact patterns are an equi-join on the lower-cased word; wildcard patterns
    are found by their literal parts, see :func:`glob_matches`.
    """
    vocab = vocabulary.select("word").distinct().withColumn("_key", F.lower("word"))
    columns = ["word", "dictionary", "topic", "pattern"]
    exact = dictionary.filter(~F.col("is_glob")).select("dictionary", "topic", "pattern")
    exact_hits = vocab.join(exact, F.col("_key") == F.col("pattern")).select(*columns)
    globs = dictionary.filter("is_glob").select("dictionary", "topic", "pattern")
    return exact_hits.unionByName(glob_matches(vocab, globs).select(*columns))


def word_topic_ids(vocabulary: DataFrame, dictionary: DataFrame, topics: Topics) -> DataFrame:
    """``word, topic_ids``: one row per matching word with the ids of its topics."""
    hits = pattern_matches(vocabulary, dictionary)
    return hits.select("word", _topic_index(topics, F.col("dictionary"), F.col("topic")).alias("tid")).groupBy(
        "word"
    ).agg(F.array_distinct(F.collect_list("tid")).alias("topic_ids"))


def dictionary_lookup(
    tokens: DataFrame,
    dictionary: DataFrame,
    keys: tuple[str, ...] = ("doc_id", "unit_no", "party"),
    topics: Topics | None = None,
) -> DataFrame:
    """Per unit and topic: ``hits`` (tokens matching the topic) and ``total`` tokens.

    Output: ``*keys, dictionary, topic, hits, total``; units without tokens
    have no rows, units without hits have rows with ``hits = 0``.
    """
    topics = topics or load_topics(dictionary)
    ids = word_topic_ids(tokens, dictionary, topics)
    tagged = tokens.select(*keys, "word").join(ids, "word", "left")
    sums = [F.count_if(F.array_contains("topic_ids", F.lit(i))).alias(f"_h{i}") for i in range(len(topics.names))]
    per_unit = tagged.groupBy(*keys).agg(F.count("*").alias("total"), *sums)
    if not topics.names:
        return per_unit.select(
            *keys,
            F.lit(None).cast("string").alias("dictionary"),
            F.lit(None).cast("string").alias("topic"),
            F.lit(0).cast("long").alias("hits"),
            "total",
        ).filter(F.lit(False))
    cells = F.array(
        *[
            F.struct(F.lit(d).alias("dictionary"), F.lit(t).alias("topic"), F.col(f"_h{i}").alias("hits"))
            for i, (d, t) in enumerate(topics.names)
        ]
    )
    return per_unit.select(*keys, "total", F.explode(cells).alias("c")).select(
        *keys, "c.dictionary", "c.topic", "c.hits", "total"
    )


def with_shares(lookup: DataFrame) -> DataFrame:
    """Add ``unmatched = total - hits`` and ``prop = hits / total``."""
    return lookup.withColumn("unmatched", F.col("total") - F.col("hits")).withColumn(
        "prop", F.try_divide(F.col("hits").cast("double"), F.col("total").cast("double"))
    )


def phrases(dictionary: DataFrame) -> DataFrame:
    """``dictionary, topic, word``: entries of several words, the words joined by single spaces."""
    parts = F.regexp_extract_all("pattern", F.lit(SINGLE_WORD_PATTERN), 0)
    entries = dictionary.filter("not is_glob").select("dictionary", "topic", parts.alias("parts"))
    return entries.filter(F.size("parts") > 1).select("dictionary", "topic", F.array_join("parts", " ").alias("word")).distinct()


def words_and_phrases(text: str, listed: DataFrame) -> Column:
    """The words of a text in order, those of a listed phrase as one item joined by spaces.

    The longest phrase starting at a word wins.  The phrases, written by
    analysts, become one regular expression over the text's words.
    """
    found = [r["word"] for r in listed.select("word").distinct().collect()]
    found.sort(key=lambda phrase: (-phrase.count(" "), phrase))
    item = "|".join([*found, "[^ ]+"])
    spaced = F.concat(F.lit(" "), F.array_join(words(text), " "), F.lit(" "))
    return F.regexp_extract_all(spaced, F.lit(f"(?<= )(?:{item})(?= )"), 0)


def keyword_contexts(hits: DataFrame, tokens: DataFrame, width: int) -> DataFrame:
    """The ``width`` tokens before and after each hit position.

    ``hits`` and ``tokens`` have ``doc_id, unit_no, token_no``; ``tokens``
    also has ``word``.  Each distinct hit position is repeated once per
    offset in ``[-width, width]`` and equi-joined to the tokens on the
    position, so only hit positions are replicated (hits are a small share of
    all tokens) and no unit is ever gathered.  Each context group holds at
    most ``2 * width + 1`` words.  Output: ``doc_id, unit_no, token_no,
    before, after`` with the context words joined by single spaces.
    """
    if width < 0:
        raise ValueError("width must not be negative")
    offsets = F.sequence(F.lit(-width), F.lit(width))
    around = (
        hits.select("doc_id", "unit_no", "token_no")
        .distinct()
        .select("doc_id", "unit_no", F.col("token_no").alias("hit_no"), F.explode(offsets).alias("offset"))
        .filter(F.col("offset") != 0)
        .withColumn("token_no", F.col("hit_no") + F.col("offset"))
    )
    ctx = around.join(tokens.select("doc_id", "unit_no", "token_no", "word"), ["doc_id", "unit_no", "token_no"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "word")))

    def side(keep):
        return F.array_join(F.transform(F.filter(ordered, keep), lambda x: x["word"]), " ")

    grouped = ctx.groupBy("doc_id", "unit_no", "hit_no").agg(
        side(lambda x: x["offset"] < 0).alias("before"), side(lambda x: x["offset"] > 0).alias("after")
    )
    return grouped.withColumnRenamed("hit_no", "token_no")
