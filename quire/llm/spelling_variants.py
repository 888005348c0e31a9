"""Groups of words that are spelling variants of one another.

Two words are near when one inserted, deleted or replaced letter turns one
into the other.  Near words are the pairs that a composed machine accepts:
the minimised acceptor of the vocabulary, a transducer that copies letters
but makes exactly one edit, and the acceptor again.

The machine is run in parts, one for each state it can start from.  An edit
lies either in the first or in the last half of a word, and the other half is
then the same in both words.  So words are grouped by a shared half, the
machine starts behind it, and only the open rest of the words is composed.
Groups that are still too large fix more letters in the same way.

A word's form is its most frequent near word, if that one is frequent enough;
following forms leads to the root that stands for the whole group.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import whole_groups
from quire.session import ensure_checkpoint_dir

MIN_LETTERS = 5
MIN_COUNT = 3
#: A form is at least this many times as frequent as the word.
FORM_RATIO = 2
#: Words composed at once; larger groups fix more letters first.
GROUP = 4096

_KEY = ["base", "head", "tail", "first", "last"]


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters (``A-Za-z`` and U+00C0 to U+00FF); only A-Z are lower-cased."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, "[^a-zÀ-ÿ]+"), lambda w: w != "")


class Acceptor:
    """Minimal acceptor of sorted distinct words; each accepted word has its place in that order.

    State ``s`` has ``arcs[s]``: (letter, next state, words of ``s`` that come
    before those of this arc).  States are numbered from the ends of words
    towards the start, which is the last one.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[list[tuple[str, int, int]]] = []
        self.final: list[bool] = []
        self.count: list[int] = []
        self._known: dict[tuple, int] = {}
        path: list[tuple[str, bool, list]] = [("", False, [])]  # letter leading here, final, arcs
        for word in words:
            shared = 0
            while shared < len(path) - 1 and shared < len(word) and path[shared + 1][0] == word[shared]:
                shared += 1
            self._close(path, shared)
            path.extend((letter, False, []) for letter in word[shared:])
            letter, _, arcs = path[-1]
            path[-1] = (letter, True, arcs)
        self._close(path, 0)
        self.start = self._state(path[0][1], path[0][2])

    def _close(self, path: list, depth: int) -> None:
        while len(path) > depth + 1:
            letter, final, arcs = path.pop()
            path[-1][2].append((letter, self._state(final, arcs)))

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        if key not in self._known:
            before, placed = int(final), []
            for letter, to in arcs:
                placed.append((letter, to, before))
                before += self.count[to]
            self._known[key] = len(self.arcs)
            self.arcs.append(placed)
            self.final.append(final)
            self.count.append(before)
        return self._known[key]

    def common(self, p: int, q: int, at_p: int, at_q: int) -> Iterator[tuple[int, int]]:
        """Places of the endings accepted from both states, counted from ``at_p`` and ``at_q``."""
        stack = [(p, q, at_p, at_q)]
        while stack:
            p, q, at_p, at_q = stack.pop()
            if self.final[p] and self.final[q]:
                yield at_p, at_q
            there = {letter: (to, before) for letter, to, before in self.arcs[q]}
            for letter, to, before in self.arcs[p]:
                if letter in there:
                    other, other_before = there[letter]
                    stack.append((to, other, at_p + before, at_q + other_before))

    def _edits(self, state: int) -> Iterator[tuple[int, int]]:
        """Pairs of endings of a state that part at their first letter and differ by one edit."""
        arcs = self.arcs[state]
        if len(arcs) + self.final[state] < 2:
            return
        for k, (letter, to, before) in enumerate(arcs):
            for _, other, other_before in arcs[:k]:  # one letter replaced
                yield from self.common(to, other, before, other_before)
            if self.final[state] and self.final[to]:  # this letter added at the end
                yield before, 0
            inner = {x: (further, skipped) for x, further, skipped in self.arcs[to]}
            for x, other, other_before in arcs:  # this letter added before x
                if x != letter and x in inner:
                    further, skipped = inner[x]
                    yield from self.common(further, other, before + skipped, other_before)

    def near_pairs(self) -> list[tuple[int, int]]:
        """Places of all pairs of words that the one-edit machine accepts, each pair once."""
        found: list[list[tuple[int, int]]] = []
        for state, arcs in enumerate(self.arcs):
            pairs = list(self._edits(state))
            for _, to, before in arcs:  # a copied letter
                if before == 0 and not pairs:
                    pairs = found[to]
                elif found[to]:
                    pairs = pairs + [(i + before, j + before) for i, j in found[to]]
            found.append(pairs)
        return found[self.start]


def _group_pairs(words: list[str], open_parts: list[str], base: int, tail: int) -> Iterator[tuple[str, str]]:
    for i, j in Acceptor(open_parts).near_pairs():
        a, b = sorted((words[i], words[j]), key=len)
        # two longer words meet in the groups of their own length, a letter added
        # right before the fixed ending in those that fix the beginning
        if len(a) == base and not (tail and len(b) > base and b.startswith(a[: base - tail])):
            yield a, b


def _compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in whole_groups(batches, _KEY):
        changes = (batch[_KEY] != batch[_KEY].shift()).any(axis=1).to_numpy()
        bounds = np.r_[np.flatnonzero(changes), len(batch)]
        words, parts = batch["word"].tolist(), batch["open"].tolist()
        base, tail = batch["base"].tolist(), batch["tail"].tolist()
        out: list[tuple[str, str]] = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 1:
                out.extend(_group_pairs(words[a:b], parts[a:b], base[a], tail[a]))
        yield pd.DataFrame(out, columns=["a", "b"])


def _halved(groups: DataFrame) -> DataFrame:
    """Fix half of the open letters: once the first half, once the last."""
    middle = F.floor((F.col("head") + F.col("base") - F.col("tail")) / 2).cast("int")
    halves = F.array(
        F.struct(middle.alias("head"), F.col("tail")), F.struct("head", (F.col("base") - middle).alias("tail"))
    )
    return groups.select("word", "base", F.explode(halves).alias("fixed")).select(
        "word",
        "base",
        "fixed.*",
        F.expr("substring(word, 1, fixed.head)").alias("first"),
        F.expr("right(word, fixed.tail)").alias("last"),
    )


def near_words(vocabulary: DataFrame, group: int = GROUP) -> DataFrame:
    """All pairs of near words of the column ``word``, once each: (``a``, ``b``).

    Words are distinct and not null; pairs of one or two letters in all are
    not looked for.
    """
    length = F.length("word")
    bases = F.array_distinct(F.array(length, F.greatest(length - 1, F.lit(1))))
    whole = vocabulary.filter(length > 0).select("word", F.explode(bases).alias("base"))
    fixed = _halved(whole.withColumn("head", F.lit(0)).withColumn("tail", F.lit(0)))
    while True:
        crowded = fixed.groupBy(*_KEY).agg(F.count("*").alias("n"))
        crowded = crowded.filter((F.col("n") > group) & (F.col("base") - F.col("head") - F.col("tail") > 1))
        crowded = crowded.drop("n").checkpoint()
        if crowded.isEmpty():
            break
        fixed = fixed.join(crowded, _KEY, "left_anti").unionByName(_halved(fixed.join(crowded, _KEY, "left_semi")))
        fixed = fixed.checkpoint()
    opened = fixed.withColumn("open", F.expr("substring(word, head + 1, length(word) - head - tail)"))
    return opened.repartition(*_KEY).sortWithinPartitions(*_KEY, "open").mapInPandas(_compose, "a string, b string")


def spelling_variants(
    words: DataFrame, word_col: str = "word", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Variants among the words of a table with one row per occurrence.

    Returns one row per distinct word of at least ``min_letters`` letters and
    ``min_count`` occurrences: ``word``, its count ``n``, the number of near
    words ``n_near``, its ``form`` and ``form_n`` (null without one) and its
    ``root``, the word itself if it has no form.  Of equally frequent near
    words the first in code-point order is the form.  Null and short words are
    left out; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(words.sparkSession)
    vocabulary = (
        words.select(F.col(word_col).alias("word"))
        .filter(F.length("word") >= min_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
        .checkpoint()
    )
    pairs = near_words(vocabulary)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    best = (
        both.select(F.col("p.a").alias("word"), F.col("p.b").alias("near"))
        .join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    )
    enough = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    formed = (
        vocabulary.join(best, "word", "left")
        .select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(enough, F.col("best.near")).alias("form"),
            F.when(enough, -F.col("best.rank")).alias("form_n"),
        )
        .checkpoint()
    )
    return formed.join(_roots(formed), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(formed: DataFrame) -> DataFrame:
    """Last form of every word that has one; each step doubles the forms followed at once."""
    steps = formed.filter("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        moved = moved.checkpoint()
        if moved.filter("moved").isEmpty():
            return moved.drop("moved")
        steps = moved.drop("moved")
