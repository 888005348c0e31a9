"""Conversation repair against a search over all edits; the messages are made up."""

import hashlib
import heapq

import numpy as np

from quire.llm import conversation_repair as repair


def cheapest(rows):
    """Faults, cost, edits and messages of the cheapest repair, by Dijkstra's algorithm."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    faults, seen = [], set()
    for _, role, text in rows:
        filled = (text or "").strip(repair.WHITE_SPACE)
        faults.append("b" if not filled else "d" if (role, text) in seen else "t" if filled[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, out = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return [faults.count(f) for f in "bdt"], cost, audit, list(out)
        ways = [(2, "I", i, r, f"{repair._ROLES[r]}:") for r in follows[last] if r != "s"]
        if i < len(rows):
            queue_role, text = rows[i][1] or " ", rows[i][2]
            ways.append((3, "D", i + 1, last, None))
            if faults[i] in ("", "t"):
                extra = faults[i] == "t"
                ways += [(2 + extra, "R", i + 1, r, f"{repair._ROLES[r]}:{text}") for r in follows[last] if r != "s"]
                if queue_role[:1] and queue_role[:1] in follows[last]:
                    ways.append((extra, "K", i + 1, queue_role[:1], f"{queue_role}:{text}"))
        for more, letter, to, role, message in ways:
            heapq.heappush(queue, (cost + more, audit + letter, to, role, out if message is None else (*out, message)))


def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch):
    rng = np.random.default_rng(2)
    roles, texts = ["user", "assistant", "system", "other", "", None], ["Yes.", "No!", "And", " ", None, "Why? ", "Long " * 2000]
    talks = {i: [(int(t) if t else None, roles[min(rng.geometric(0.5) - 1, 5)], f"{texts[rng.integers(7)] or ''}" + rng.choice(["", "1.", "2"])) for t in range(rng.integers(1, 14))] for i in range(60)}
    talks |= {60: [(1, "x", "a.")] * 3, 61: [(i, "user", f"{i}.") for i in range(40)], 62: [(i, None, f"{i}") for i in range(31)], 63: [(5, "user", None)]}
    talks[None] = [(3, "assistant", "Hm."), (9, "user", "Oh")]
    rows = [(c, *m, "clash") for c, talk in talks.items() for m in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string")
    for length in (repair.PIECE_MESSAGES, 1, 3):
        monkeypatch.setattr(repair, "PIECE_MESSAGES", length)
        fixed = repair.repair_conversations(table).cache()
        found = {r["conv"]: r for r in repair.repair_summary(fixed).collect()}
        assert len(found) == len(talks) and (fixed.count() > len(talks)) == (length < 4)
        for conv, talk in talks.items():
            faults, cost, audit, messages = cheapest(talk)
            r = found[None if conv is None else str(conv)]
            assert [r["blank"], r["duplicate"], r["truncated"]] == faults
            assert (r["cost"], r["audit"]) == (cost, audit)
            assert r["repaired_sha256"] == hashlib.sha256("\n".join(messages).encode()).hexdigest()
    sent = repair.repaired_messages(fixed).filter("conv = '61'").orderBy("piece", "place").collect()
    assert [r["role"] for r in sent] == ["user", "assistant"] * 20 and {r["text"] for r in sent} >= {"0.", "39."}


def test_turns_and_order_of_speakers(spark):
    rows = [(1, 4, "user", "A."), (1, 9, "assistant", "B."), (1, 9, "assistant", "C."), (1, None, "system", "D."), (2, None, "user", "E.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv"]: (r["gaps"], r["illegal"]) for r in repair.repair_summary(repair.repair_conversations(table)).collect()}
    assert found == {"1": (4, 1), "2": (0, 0)}
    assert repair.repair_summary(repair.repair_conversations(table.filter("false"))).count() == 0
