r"""Personal data in texts: fixed formats first, then identifiers learned from their surroundings.

Formats find e-mail addresses, IP addresses, card numbers that pass the Luhn
test and international phone numbers.  These finds are the seeds of a
bootstrap: the words around them become lexical patterns ("call me on _"),
and patterns and identifiers form a graph that is scored in rounds.  A
pattern is trusted for a kind when nearly all distinct items seen in it that
speak for or against the kind are of that kind; look-alikes that could be of
the kind, but aren't judged yet, say nothing, unless they are far more than
the known ones: then the pattern surrounds ordinary numbers.  A look-alike that no format accepted (a card number with a
typing error, a phone number without its country code) is taken over when a
trusted pattern surrounds it, and then supports further patterns.

All steps are SQL expressions.  The patterns use possessive repetition and
look-behind so that very long runs of digits or letters take linear time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir

KINDS = ["email", "ip", "card", "phone"]

#: Formats by kind; each equals its plain greedy form, without backtracking over long runs.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: Look-alikes: digit groups with common separators, and anything around an @.
LOOKALIKE = r"(?<![A-Za-z0-9@])[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![A-Za-z0-9@])|(?<![^\s])[^\s@]++@[^\s@]++"

MIN_SEEDS = 5.0
MIN_CONFIDENCE = 0.9
ROUNDS = 3
#: Least share of known identifiers among all items in a pattern that could be of the kind.
MIN_KNOWN = 0.2
#: Share of arbitrary digit groups that a format accepts by accident: a tenth passes the Luhn test.
BY_CHANCE = {"card": 0.1}
CONTEXT_CHARS = 48

SPAN = "struct<start:int,ord:int,end:int,value:string>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _found(text: Column, pattern: str, order: int) -> Column:
    """All matches as (start, kind order, end, value), counted in code points from 0.

    Positions add up from match to match.  Spark copies what such a sum carries
    along at every step, so matches are taken in stretches of the square root
    of their number.
    """
    none = F.array().cast(f"array<{SPAN}>")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))

    def place(v: Column) -> Column:
        n = F.size(v["m"])
        width = F.ceil(F.sqrt(n)).cast("int")

        def one(acc: Column, i: Column) -> Column:
            value = F.element_at(v["m"], i)
            start = acc["at"] + F.element_at(v["b"], i)
            end = start + F.length(value)
            span = F.struct(start.alias("start"), F.lit(order).alias("ord"), end.alias("end"), value.alias("value"))
            return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

        def stretch(acc: Column, first: Column) -> Column:
            inside = F.sequence(first, F.least(first + width - 1, n))
            done = F.aggregate(inside, F.struct(acc["at"].alias("at"), none.alias("out")), one)
            return _let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(acc["out"], F.array(d["out"])).alias("out")))

        zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("out"))
        return F.flatten(F.aggregate(F.sequence(F.lit(1), n, width), zero, stretch, lambda acc: acc["out"]))

    return F.when(text.rlike(pattern), _let(F.struct(matches.alias("m"), between.alias("b")), place)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(
        F.filter(digits, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(IP_PARTS),
        "card": n.between(14, 19) & _luhn(value),
        "phone": n.between(10, 15),
    }[kind]


def base_spans(text: Column) -> Column:
    """Identifiers that match a format, sorted by start and then by kind."""
    accepts = lambda kind: lambda s: _valid(kind, s["value"])
    parts = [F.filter(_found(text, FORMATS[k], i), accepts(k)) for i, k in enumerate(KINDS)]
    return F.array_sort(F.concat(*parts))


def _context(text: Column, span: Column) -> Column:
    """Lexical patterns around a span: two words before it, and one word on either side."""
    plain = lambda s: F.filter(F.split(F.regexp_replace(F.lower(s), r"[^\p{L}]+", " "), " "), lambda w: w != "")
    begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    # one look into the text for both sides: finding a position takes longer, the further on it is
    around = F.substring(text, begin + 1, span["end"] - begin + CONTEXT_CHARS)

    def patterns(near: Column) -> Column:
        left = plain(F.substring(near, F.lit(1), span["start"] - begin))
        right = plain(F.substring(near, span["end"] - begin + 1, F.lit(CONTEXT_CHARS)))
        before, after = F.try_element_at(left, F.lit(-1)), F.try_element_at(right, F.lit(1))
        return F.filter(
            F.array(
                F.concat(F.try_element_at(left, F.lit(-2)), F.lit(" "), before, F.lit(" _")),
                F.concat(before, F.lit(" _ "), after),
            ),
            lambda p: p.isNotNull(),
        )

    return _let(around, patterns)


def _fits(order: Column, value: Column) -> Column:
    """Whether a look-alike could be an identifier of the given kind."""
    n = F.length(_digits(value))
    return (
        F.when(order == 0, value.contains("@"))
        .when(order == 1, value.rlike(r"^[0-9]+(\.[0-9]+){3}$"))
        .when(order == 2, n.between(13, 19))
        .otherwise(n.between(7, 15) & ~value.contains("@"))
    )


def _discover(spans: DataFrame) -> DataFrame:
    """Score the graph of patterns and identifiers; return (item, ord) of look-alikes taken over.

    ``spans`` has one row per (pattern, item, ord), ord null for look-alikes.
    Both sides are only ever aggregated or equi-joined, so a pattern that
    surrounds a large share of all identifiers is pre-aggregated in each task.
    """
    graph = spans.distinct().checkpoint()
    known = graph.filter("ord IS NOT NULL").select("pattern", "item", "ord")
    size = graph.groupBy("pattern").agg(F.count_distinct("item").alias("n"))
    unknown = graph.filter("ord IS NULL").select("pattern", "item", "value")
    taken = None
    chance = F.get(F.array(*[F.lit(BY_CHANCE.get(k, 0.0)) for k in KINDS]), F.col("ord"))
    for _ in range(ROUNDS):
        support = known if taken is None else known.unionByName(
            unknown.join(taken, "item").select("pattern", "item", "ord")
        )
        unjudged = (unknown if taken is None else unknown.join(taken, "item", "left_anti")).groupBy("pattern").agg(
            F.array(*[F.count_if(_fits(F.lit(i), F.col("value"))) for i in range(len(KINDS))]).alias("unjudged")
        )
        trusted = (
            support.groupBy("pattern", "ord")
            .agg(F.count("*").alias("hits"))
            .join(size, "pattern")
            .join(unjudged, "pattern", "left")
            .withColumn("open", F.coalesce(F.get("unjudged", F.col("ord")), F.lit(0)))
            .withColumn("confidence", F.col("hits") / (F.col("n") - F.col("open")))
            .withColumn("fitting", F.col("hits") + F.col("open"))
            .filter((F.col("hits") >= MIN_SEEDS) & (F.col("confidence") >= MIN_CONFIDENCE))
            .filter(F.col("hits") >= MIN_KNOWN * F.col("fitting"))
            # three standard deviations more than arbitrary digits would give
            .filter(F.col("hits") > chance * F.col("fitting") + 3 * F.sqrt(chance * (1 - chance) * F.col("fitting")))
            .select("pattern", "ord", "confidence")
        )
        taken = (
            unknown.join(trusted, "pattern")
            .filter(_fits(F.col("ord"), F.col("value")))
            .groupBy("item")
            .agg(F.max_by("ord", F.struct("confidence", -F.col("ord"))).alias("ord"))
            .checkpoint()
        )
    return taken


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data per row: ``id``, ``version`` (hash of the text), ``base`` and ``learned``.

    Both are arrays of (start, ord, end, value) sorted by start; ``ord`` is
    the position of the kind in :data:`KINDS`.  Positions count code points
    from 0, ends are exclusive.  Null and empty texts have empty arrays.
    Repeated rows are returned as often as they come in.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    first = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("version"), text.alias("t"), base_spans(text).alias("base"))
    overlaps = lambda c: F.exists("base", lambda b: (c["start"] < b["end"]) & (b["start"] < c["end"]))
    # most look-alikes start like a span that a format found, which is quicker to see
    free = _let(
        F.transform("base", lambda b: b["start"]),
        lambda starts: F.filter(_found(F.col("t"), LOOKALIKE, -1), lambda c: ~(F.array_contains(starts, c["start"]) | overlaps(c))),
    )
    with_context = lambda spans: F.transform(
        spans, lambda s: F.struct(s.alias("span"), F.xxhash64(s["value"]).alias("item"), _context(F.col("t"), s).alias("patterns"))
    )
    found = (
        first.withColumn("free", free)
        .select("id", "version", "base", with_context(F.col("free")).alias("free"), with_context(F.col("base")).alias("seeds"))
        .checkpoint()
    )
    seen = found.select(F.explode(F.concat("seeds", "free")).alias("s")).select(
        F.explode("s.patterns").alias("pattern"),
        F.col("s.item").alias("item"),
        F.when(F.col("s.span.ord") >= 0, F.col("s.span.ord")).alias("ord"),
        F.when(F.col("s.span.ord") < 0, F.col("s.span.value")).alias("value"),
    )
    taken = _discover(seen)
    learned = (
        found.select("id", "version", F.explode("free").alias("s"))
        .select("id", "version", F.col("s.item").alias("item"), "s.span")
        .distinct()
        .join(taken, "item")
        .groupBy(F.col("id").alias("l_id"), F.col("version").alias("l_version"))
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("span.start").alias("start"), F.col("ord"), F.col("span.end").alias("end"), F.col("span.value").alias("value")
                    )
                )
            ).alias("learned")
        )
    )
    same = F.col("id").eqNullSafe(F.col("l_id")) & (F.col("version") == F.col("l_version"))
    return found.select("id", "version", "base").join(learned, same, "left").select(
        "id", "version", "base", F.coalesce("learned", F.array().cast(f"array<{SPAN}>")).alias("learned")
    )


def redact_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``docs`` with every identifier replaced by its kind in brackets, such as ``[email]``.

    Rows and other columns stay as they are.  Where identifiers of two kinds
    overlap, the one that starts first is replaced and the rest of the other
    one goes with it.  Null texts stay null.
    """
    found = find_personal_data(docs, id_col, text_col)
    cuts = (
        found.select(F.col("id").alias("c_id"), F.col("version").alias("c_version"), F.array_sort(F.concat("base", "learned")).alias("cuts"))
        .filter(F.size("cuts") > 0)
        .dropDuplicates(["c_id", "c_version"])
    )
    held = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("version"))
    same = F.col("id").eqNullSafe(F.col("c_id")) & (F.col("version") == F.col("c_version"))
    text = F.col("row")[text_col]
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.get(names, s["ord"]))).otherwise(acc["out"]).alias("out"),
        )

    rest = lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    clean = F.aggregate("cuts", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)
    new_text = F.when(F.col("cuts").isNull(), text).otherwise(clean)
    return held.join(cuts, same, "left").select(
        *[(new_text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    )


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["ord"]), s["start"], s["end"])), ","
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and positions of personal data for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    count = lambda i: F.size(F.filter("base", lambda s: s["ord"] == i)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("base", "learned"))).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"),
    )
