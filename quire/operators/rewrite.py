"""Ordered literal rewrite rules, shared and per party.

Rules come from a small table: ``(rule_id, corpus, stage, rule_no, pattern,
replacement)``.  A unit of party ``p`` gets the rules of the stage whose
corpus is null, in ``rule_no`` order, then those whose corpus is ``p``.
Each rule replaces every non-overlapping occurrence of its literal pattern
in the text left by the rules before it.

A short list of rules is compiled into a chain of built-in ``replace`` calls:
one chain for the shared rules and a ``CASE`` over parties for their own
rules, so the whole rewrite stays inside generated code.  A long list stays
data: every party's rules are one array, joined to its units and folded over
their text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import count_occurrences

#: Rules of a stage up to which they are compiled.
COMPILED_RULES = 500

_RULES = "array<struct<rule_id:bigint,stage:string,pattern:string,replacement:string>>"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    pattern: str
    replacement: str


@dataclass
class RuleSet:
    """The rules of one stage: shared ones and those of each party, in order.

    A long list is held as the table ``long`` instead.
    """

    stage: str
    shared: list[Rule] = field(default_factory=list)
    by_party: dict[str, list[Rule]] = field(default_factory=dict)
    long: DataFrame | None = None

    def for_party(self, party: str | None) -> list[Rule]:
        return self.shared + (self.by_party.get(party, []) if party is not None else [])


def load_rules(rules: DataFrame, stage: str) -> RuleSet:
    """The rules of one stage; only a short list is read to the driver."""
    chosen = rules.filter(F.col("stage") == stage).select("rule_id", "corpus", "rule_no", "pattern", "replacement")
    rows = chosen.limit(COMPILED_RULES + 1).collect()
    if len(rows) > COMPILED_RULES:
        return RuleSet(stage, long=chosen)
    rows.sort(key=lambda r: (r["corpus"] is not None, r["corpus"] or "", r["rule_no"], r["rule_id"]))
    out = RuleSet(stage)
    for r in rows:
        rule = Rule(r["rule_id"], r["pattern"], r["replacement"])
        if r["corpus"] is None:
            out.shared.append(rule)
        else:
            out.by_party.setdefault(r["corpus"], []).append(rule)
    return out


def _chain(text: Column, rules: list[Rule]) -> Column:
    for r in rules:
        text = F.replace(text, F.lit(r.pattern), F.lit(r.replacement))
    return text


def apply_rules(units: DataFrame, rules: RuleSet, text: str = "text", party: str = "party") -> DataFrame:
    """Rewrite ``text`` of every unit with the rules of its party."""
    if rules.long is not None:
        folded = F.aggregate("_rules", F.col(text), lambda t, r: F.replace(t, r["pattern"], r["replacement"]))
        return with_rules(units, [rules], party).withColumn(text, folded).drop("_rules")
    if not rules.shared and not rules.by_party:
        return units
    out = units.withColumn(text, _chain(F.col(text), rules.shared))
    if rules.by_party:
        case = None
        for p, own in sorted(rules.by_party.items()):
            branch = _chain(F.col(text), own)
            cond = F.col(party) == F.lit(p)
            case = F.when(cond, branch) if case is None else case.when(cond, branch)
        out = out.withColumn(text, case.otherwise(F.col(text)))
    return out


def _rules_array(rules: list[Rule], stage: str) -> Column:
    if not rules:
        return F.array().cast(_RULES)
    return F.array(
        *[
            F.struct(
                F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                F.lit(stage).alias("stage"),
                F.lit(r.pattern).alias("pattern"),
                F.lit(r.replacement).alias("replacement"),
            )
            for r in rules
        ]
    )


def party_rule_array(rule_sets: list[RuleSet], party: str = "party") -> Column:
    """Per-row array of the rules a unit goes through, stage after stage."""
    parties = sorted({p for rs in rule_sets for p in rs.by_party})

    def for_party(p: str | None) -> Column:
        arrays = [_rules_array(rs.for_party(p), rs.stage) for rs in rule_sets]
        return F.concat(*arrays) if len(arrays) > 1 else arrays[0]

    case = None
    for p in parties:
        cond = F.col(party) == F.lit(p)
        case = F.when(cond, for_party(p)) if case is None else case.when(cond, for_party(p))
    default = for_party(None)
    return default if case is None else case.otherwise(default)


def with_rules(units: DataFrame, rule_sets: list[RuleSet], party: str = "party") -> DataFrame:
    """Units with ``_rules``: the rules each goes through, stage after stage."""
    short = [rs for rs in rule_sets if rs.long is None]
    if len(short) == len(rule_sets):
        return units.withColumn("_rules", party_rule_array(rule_sets, party))
    parts = []
    for i, rs in enumerate(rule_sets):
        if rs.long is None:
            parts.append(party_rule_array([rs], party))
            continue
        rule = F.struct("rule_no", "rule_id", F.lit(rs.stage).alias("stage"), "pattern", "replacement")
        ordered = F.array_sort(F.collect_list(rule)).cast("array<struct<rule_no:int,rule_id:bigint,stage:string,pattern:string,replacement:string>>")
        listed = F.transform(ordered, lambda r: F.struct(*[r[c].alias(c) for c in ("rule_id", "stage", "pattern", "replacement")]))
        own = rs.long.filter("corpus is not null").groupBy(F.col("corpus").alias(f"_of{i}")).agg(listed.alias(f"_own{i}"))
        shared = rs.long.filter("corpus is null").agg(listed.alias("rules")).scalar()
        units = units.join(own, F.col(party) == F.col(f"_of{i}"), "left").drop(f"_of{i}")
        parts.append(F.concat(shared, F.coalesce(f"_own{i}", F.array().cast(_RULES))))
    return units.withColumn("_rules", F.concat(*parts)).drop(*[f"_own{i}" for i in range(len(rule_sets))])


def rule_firings(units: DataFrame, rule_sets: list[RuleSet]) -> DataFrame:
    """``rule_id, replacements, changed`` per unit and rule that ran on it.

    Occurrences are counted on the text as it stood when the rule ran, so a
    rule whose pattern an earlier rule destroyed counts zero.
    """
    init = F.struct(
        F.col("text").alias("t"),
        F.array().cast("array<struct<rule_id:bigint,n:bigint>>").alias("fired"),
    )

    def step(acc: Column, r: Column) -> Column:
        n = count_occurrences(acc["t"], r["pattern"])
        return F.struct(
            F.replace(acc["t"], r["pattern"], r["replacement"]).alias("t"),
            F.array_append(acc["fired"], F.struct(r["rule_id"].alias("rule_id"), n.alias("n"))).alias("fired"),
        )

    folded = with_rules(units, rule_sets).select(F.aggregate("_rules", init, step)["fired"].alias("fired"))
    return folded.select(F.explode("fired").alias("f")).select("f.rule_id", F.col("f.n").alias("replacements"))
