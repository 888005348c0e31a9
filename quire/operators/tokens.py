"""Word tokens and stop-word removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import trim_white_space, words


def tokenize(units: DataFrame, keys: tuple[str, ...] = ("doc_id", "unit_no")) -> DataFrame:
    """One row per token occurrence: ``*keys, token_no, party, word``.

    A token is a maximal run of letters, marks, numbers or '_'; everything
    else separates tokens.  ``token_no`` is the 1-based position in the unit.
    """
    return units.select(
        *keys, "party", F.posexplode(words("text")).alias("_pos", "word")
    ).select(*keys, (F.col("_pos") + 1).alias("token_no"), "party", "word")


def build_stop_lexicon(stop_lists: DataFrame) -> DataFrame:
    """``lexicon, party, word``: trimmed, lower-cased, de-duplicated stop words.

    ``party`` is the list's corpus; null means the list applies to every party.
    """
    word = F.lower(trim_white_space("word"))
    return (
        stop_lists.select("lexicon", F.col("corpus").alias("party"), word.alias("word"))
        .filter(F.col("word") != "")
        .dropDuplicates(["lexicon", "party", "word"])
    )


def remove_stop_words(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Drop tokens equal to a stop word of their party.

    A party's stop words are the words of lexicons with a null party plus
    those of its own lexicons.  Every occurrence of other words stays.
    Both anti joins hit small lexicon tables, which Spark broadcasts.
    """
    shared = lexicon.filter(F.col("party").isNull()).select("word").distinct()
    own = lexicon.filter(F.col("party").isNotNull()).select("party", "word").distinct()
    return tokens.join(shared, "word", "left_anti").join(own, ["party", "word"], "left_anti").select(
        *tokens.columns
    )
