"""The manifesto register: party names normalised, unusable rows flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import normalise_label, trim_white_space


def normalise_register(manifestos: DataFrame) -> DataFrame:
    """One row per register row with ``party``, ``lang``, ``usable`` and ``reason``.

    ``party`` is the corpus trimmed, lower-cased and with inner white space
    runs joined by '_' (null when missing or empty), so ``' Civic Union'``
    and ``civic_union`` name the same party.
    """
    party = normalise_label("corpus")
    return manifestos.select(
        "doc_id",
        party.alias("party"),
        F.lower(trim_white_space("lang")).alias("lang"),
        "election_year",
        "declared_pages",
        party.isNotNull().alias("usable"),
        F.when(party.isNull(), F.lit("missing_party")).alias("reason"),
    )


def parties(register: DataFrame) -> DataFrame:
    """``(doc_id, party)`` for every registered manifesto; party may be null."""
    return normalise_register(register).select("doc_id", "party")
