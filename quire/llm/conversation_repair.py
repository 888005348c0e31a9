"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty or has an optional system message and then
pairs of a user's and an assistant's message.  Messages can be kept, given the
other speaker's role, deleted or inserted; the cheapest way is a shortest path
through four states (nothing yet, after a system, user or assistant message).

Long conversations are solved in pieces, all at once.  Costs to go are
computed backwards from a guessed cost vector at the end of every piece.  A
second pass goes over the pieces from the last to the first and runs each one
again from the true vector, but only until it differs from the guessed run by
a constant, which usually takes a few messages.  With the costs in place, every piece traces its edits forwards from each state, always
taking the alphabetically first letter of a cheapest way; chaining the states
tells where each piece really starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir, materialize

#: Messages, characters and rows to delete after which a long conversation is cut.
PIECE_MESSAGES = 4096
PIECE_CHARS = 4 << 20
PIECE_ROWS = 1 << 20

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

_NO_TURN = -(1 << 63)
_LEGAL = {"su", "ua", "au"}
_ROLES = {"u": "user", "a": "assistant"}
# states: nothing yet, after a system, a user, an assistant message
_SPEAKER = "uuau"  # who may speak next
_AFTER = (2, 2, 3, 2)  # the state after that
_DONE = (0, 4, 2, 0)  # cost of a sound end

_PIECE = (
    "conv string, piece long, codes string, roles array<string>, texts array<string>, blank long, duplicate long, "
    "truncated long, illegal long, first_role string, last_role string, turns long, first_turn long, last_turn long"
)


@lru_cache(maxsize=1 << 16)
def _step(code: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Costs to go before a row from those after it, less a constant, and each state's edits up to that row.

    A row's code is ``D`` if it must go, else the initial of its role (``x``
    for others), as a capital if the message is truncated.
    """
    options = []
    for state in range(4):
        ways = {DELETE: (COST[DELETE] + after[state], state)}
        if code != DELETE:
            extra, role = int(code.isupper()), code.lower()
            ways[REROLE] = (COST[REROLE] + extra + after[_AFTER[state]], _AFTER[state])
            if role == _SPEAKER[state]:
                ways[KEEP] = (extra + after[_AFTER[state]], _AFTER[state])
            elif role == "s" and state == 0:
                ways[KEEP] = (extra + after[1], 1)
        options.append(ways)
    costs = [min(cost for cost, _ in ways.values()) for ways in options]
    for _ in range(2):  # at most two insertions in a row are of use
        costs = [min(costs[s], COST[INSERT] + costs[_AFTER[s]]) for s in range(4)]
    moves = []
    for state in range(4):
        letters = ""
        while True:
            ways = options[state] | {INSERT: (COST[INSERT] + costs[_AFTER[state]], _AFTER[state])}
            letter = min(edit for edit, (cost, _) in ways.items() if cost == costs[state])
            letters += letter
            state = ways[letter][1]
            if letter != INSERT:
                break
        moves.append((letters, state))
    return tuple(c - min(costs) for c in costs), tuple(moves)


def _costs_before(codes: str, after: tuple[int, ...]) -> tuple[int, ...]:
    for code in reversed(codes):
        after = _step(code, after)[0]
    return after


def _corrected(codes: str, after: tuple[int, ...], before: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a piece, rerun until they differ from the run that led to ``before`` by a constant only."""
    guess = _DONE
    for code in reversed(codes):
        if guess == after:
            return before
        guess, after = _step(code, guess)[0], _step(code, after)[0]
    return after


def _trace(codes: str, after: tuple[int, ...], states: list[int]) -> tuple[list[int], list[str]]:
    """State after the rows and edits of each row, for every given starting state."""
    moves = []
    for code in reversed(codes):
        after, move = _step(code, after)
        moves.append(move)
    edits: list[list[str]] = [[] for _ in states]
    for move in reversed(moves):
        for k, state in enumerate(states):
            letters, states[k] = move[state]
            edits[k].append(letters)
    return states, ["".join(e) for e in edits]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of the conversations of a sorted partition; rows to delete keep only their code."""
    number = TaskContext.get().partitionId() << 33
    piece: dict | None = None
    held = 0
    last = None
    for batch in batches:
        out = []
        for row in zip(batch["conv"], batch["at"], batch["role"], batch["text"], batch["fault"]):
            conv, at, role, text, fault = row
            if last is not None and row[:4] == last[:4] and fault != BLANK:
                fault = DUPLICATE
            full = piece is not None and (
                len(piece["roles"]) >= PIECE_MESSAGES or held >= PIECE_CHARS or len(piece["codes"]) >= PIECE_ROWS
            )
            if piece is None or full or piece["conv"] != conv:
                if piece is not None:
                    out.append(piece | {"codes": "".join(piece["codes"])})
                number, held = number + 1, 0
                piece = {"conv": conv, "piece": number, "codes": [], "roles": [], "texts": []}
                piece |= dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0)
                piece |= {"first_role": role[:1], "last_role": None, "first_turn": at, "last_turn": _NO_TURN}
            elif piece["last_role"] + role[:1] not in _LEGAL:
                piece["illegal"] += 1
            if at != piece["last_turn"]:
                piece["turns"] += 1
                piece["first_turn"] = at if piece["first_turn"] == _NO_TURN else piece["first_turn"]
            piece["last_role"], piece["last_turn"] = role[:1], at
            if fault:
                piece[("blank", "duplicate", "truncated")[fault - 1]] += 1
            if fault in (BLANK, DUPLICATE):
                piece["codes"].append(DELETE)
            else:
                code = role[:1] if role[:1] in ("s", "u", "a") else "x"
                piece["codes"].append(code.upper() if fault else code)
                piece["roles"].append(role)
                piece["texts"].append(text)
                held += len(text)
            last = row
        if out:
            yield pd.DataFrame(out)
    if piece is not None:
        yield pd.DataFrame([piece | {"codes": "".join(piece["codes"])}])


def _guess(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield b.assign(before=[list(_costs_before(codes, _DONE)) for codes in b["codes"]])


def _fix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Costs after each piece, from the last piece of a conversation to its first."""
    conv, costs = object(), _DONE
    for b in batches:
        after, last = [], []
        for c, codes, before in zip(b["conv"], b["codes"], b["before"]):
            last.append(c != conv)
            costs = _DONE if last[-1] else costs
            after.append(list(costs))
            costs = _corrected(codes, costs, tuple(int(x) for x in before))
            conv = c
        yield b[["conv", "piece", "codes"]].assign(after=after, last=last)


def _ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        ends = [_trace(codes, tuple(after), [0, 1, 2, 3])[0] for codes, after in zip(b["codes"], b["after"])]
        yield b[["conv", "piece", "after", "last"]].assign(ends=ends)


def _starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, state = None, 0
    for b in batches:
        starts = []
        for c, ends in zip(b["conv"], b["ends"]):
            state = state if c == conv else 0
            starts.append(state)
            conv, state = c, int(ends[state])
        yield b[["piece", "after", "last"]].assign(start=starts)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        audits, costs, all_roles, all_texts = [], [], [], []
        for codes, after, state, last, roles, texts in zip(b["codes"], b["after"], b["start"], b["last"], b["roles"], b["texts"]):
            (end,), (audit,) = _trace(codes, tuple(after), [state])
            if last:
                audit += INSERT * (_DONE[end] // COST[INSERT])
            rows, messages = iter(codes), zip(roles, texts)
            cost, new_roles, new_texts = 0, [], []
            for edit in audit:
                cost += COST[edit]
                code = DELETE if edit == INSERT else next(rows)
                role, text = (None, "") if code == DELETE else next(messages)
                if edit != DELETE:
                    new_roles.append(role if edit == KEEP else _ROLES[_SPEAKER[state]])
                    new_texts.append(text)
                    cost += code != DELETE and code.isupper()
                    state = 1 if edit == KEEP and code in "sS" else _AFTER[state]
            audits.append(audit)
            costs.append(cost)
            all_roles.append(new_roles)
            all_texts.append(new_texts)
        yield b.drop(columns=["codes", "after", "start", "last"]).assign(
            audit=audits, cost=costs, roles=all_roles, texts=all_texts
        )


def _faults(text: Column) -> Column:
    """Blank or truncated message; null if it has neither fault."""
    filled = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(filled == "", BLANK).when(~F.right(filled, F.lit(1)).isin(".", "!", "?"), TRUNCATED)


def repair_conversations(
    messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Repair every conversation of a table of messages.

    Messages are taken by turn, nulls first, then by role and text.  Blank
    messages and those whose role and text came earlier in the conversation
    are deleted.  An edit costs 0 (keep), 2 (rerole or insert) or 3 (delete),
    and a message without ``.``, ``!`` or ``?`` at its end costs 1 more unless
    it is deleted.  A null role or text counts as one space; rows without a
    conversation form one of their own.

    Returns one row per piece of a conversation; most have one piece only.
    ``conv`` is the conversation as a string, ``piece`` orders its pieces.
    ``roles`` and ``texts`` are the repaired messages, ``audit`` the edits
    (K, R, D, I) and ``cost`` their cost.  ``blank``, ``duplicate`` and
    ``truncated`` count the rows by their first fault and ``illegal`` the
    neighbours out of order within the piece; the first and last role and turn
    and the number of ``turns`` let callers add up pieces.  An empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    rows = messages.select(
        F.col(conv_col).cast("string").alias("conv"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(_NO_TURN)).alias("at"),
        F.coalesce(role_col, F.lit(" ")).alias("role"),
        F.coalesce(text_col, F.lit(" ")).alias("text"),
    )
    rows = rows.withColumns({"h1": F.xxhash64("conv", "role", "text"), "h2": F.xxhash64("text", "role", "conv")})
    # equal rows of one turn lie side by side later on; here only those of later turns count
    repeated = rows.groupBy("h1", "h2").agg(F.min("at").alias("first"), F.max("at").alias("final"))
    repeated = repeated.filter("first < final").drop("final")
    fault = F.when(_faults(F.col("text")) == BLANK, BLANK).when(F.col("at") > F.col("first"), DUPLICATE)
    pieces = materialize(
        rows.join(repeated, ["h1", "h2"], "left")
        .select("conv", "at", "role", "text", F.coalesce(fault, _faults(F.col("text")), F.lit(0)).alias("fault"))
        .repartitionByRange("conv", "at")
        .sortWithinPartitions("conv", "at", "role", "text")
        .mapInPandas(_cut, _PIECE),
        "conversation-pieces",
    )
    solved = _long_conversations(pieces)
    done = F.array(*[F.lit(c) for c in _DONE])
    ready = pieces.join(solved, "piece", "left").withColumns(
        {"after": F.coalesce("after", done), "start": F.coalesce("start", F.lit(0)), "last": F.coalesce("last", F.lit(True))}
    )
    return ready.mapInPandas(_repair, _PIECE.replace("codes string, ", "") + ", audit string, cost long")


def _long_conversations(pieces: DataFrame) -> DataFrame:
    """Of conversations in several pieces: each piece's costs ``after`` it, its ``start`` state, and if it is the ``last``."""
    several = pieces.groupBy("conv").agg(F.count("*").alias("n")).filter("n > 1").select(F.col("conv").alias("long"))
    own = pieces.select("conv", "piece", "codes").join(several, F.col("conv").eqNullSafe(F.col("long"))).drop("long")
    guessed = own.mapInPandas(_guess, "conv string, piece long, codes string, before array<int>")
    fixed = (
        guessed.repartition("conv")
        .sortWithinPartitions("conv", F.desc("piece"))
        .mapInPandas(_fix, "conv string, piece long, codes string, after array<int>, last boolean")
    )
    ends = fixed.repartition("piece").mapInPandas(
        _ends, "conv string, piece long, after array<int>, last boolean, ends array<int>"
    )
    ordered = ends.repartition("conv").sortWithinPartitions("conv", "piece")
    return ordered.mapInPandas(_starts, "piece long, after array<int>, last boolean, start int")


def repaired_messages(repaired: DataFrame) -> DataFrame:
    """The messages of repaired conversations: ``conv``, ``piece``, ``place`` in it, ``role``, ``text``."""
    both = F.posexplode(F.arrays_zip("roles", "texts")).alias("place", "m")
    return repaired.select("conv", "piece", both).select("conv", "piece", "place", "m.roles", "m.texts").toDF(
        "conv", "piece", "place", "role", "text"
    )


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counted = ["blank", "duplicate", "truncated", "illegal", "cost"]
    total: dict | None = None

    def finished(t: dict) -> dict:
        gaps = t["last_turn"] - t["first_turn"] + 1 - t["turns"] if t["turns"] else 0
        return {k: t[k] for k in ["conv", *counted]} | {
            "gaps": gaps, "audit": "".join(t["audit"]), "repaired_sha256": t["digest"].hexdigest()
        }

    for b in batches:
        out = []
        for row in b.to_dict("records"):
            if total is None or total["conv"] != row["conv"]:
                if total is not None:
                    out.append(finished(total))
                total = dict.fromkeys([*counted, "turns"], 0)
                total |= {"conv": row["conv"], "audit": [], "digest": hashlib.sha256(), "text": False}
                total |= {"first_turn": _NO_TURN, "last_turn": _NO_TURN, "last_role": None}
            for k in counted:
                total[k] += row[k]
            total["illegal"] += total["last_role"] is not None and total["last_role"] + row["first_role"] not in _LEGAL
            total["turns"] += row["turns"] - int(row["turns"] > 0 and row["first_turn"] == total["last_turn"])
            if total["first_turn"] == _NO_TURN:
                total["first_turn"] = row["first_turn"]
            total["last_turn"], total["last_role"] = row["last_turn"], row["last_role"]
            total["audit"].append(row["audit"])
            for role, text in zip(row["roles"], row["texts"]):
                total["digest"].update(f"{chr(10) if total['text'] else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                total["text"] = True
        if out:
            yield pd.DataFrame(out)
    if total is not None:
        yield pd.DataFrame([finished(total)])


def repair_summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits and their cost, and a digest of the repaired messages.

    ``gaps`` counts the turns missing between the first and the last one.
    """
    return (
        repaired.repartition("conv")
        .sortWithinPartitions("conv", "piece")
        .mapInPandas(
            _summaries,
            "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
        )
    )
