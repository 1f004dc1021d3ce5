"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

import hashlib
import heapq
import random

from ledgerframe.llm.turns import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, rank int, chunk string"
FOLLOWS = {0: (2, "user"), 1: (2, "user"), 2: (3, "assistant"), 3: (2, "user")}
KEEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest(turns):
    """Cost, audit and turns of the cheapest repair; a heap gives equal costs in the order of their audits."""
    heap, seen = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, audit, out
        if (i, state) in seen:
            continue
        seen.add((i, state))
        after, name = FOLLOWS[state]
        heapq.heappush(heap, (cost + 3, audit + "I", i, after, (*out, (name, ""))))
        if i == len(turns):
            continue
        role, text, fault = turns[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, out))
        if fault in ("", "truncated"):
            more = 3 if fault else 0
            heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, after, (*out, (name, text))))
            if (state, role[:1]) in KEEPS:
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, KEEPS[state, role[:1]], (*out, (role, text))))


def plain_report(rows):
    for conv in {r[0] for r in rows}:
        turns, seen, judged = [(r[1], r[2] or " ", " " if r[3] is None else r[3]) for r in rows if r[0] == conv], set(), []
        for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0)):
            bare = text.strip(" \t\n\v\f\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
            seen.add((role, text))
            judged.append((role, text, fault))
        numbers = {t[0] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, out = cheapest(judged)
        counts = [sum(f == fault for *_, f in judged) for fault in ("blank", "duplicate", "truncated")]
        yield conv, gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(":".join(t) for t in out).encode()).hexdigest()


def made_turns(rng):
    texts = ["Fine.", "", " \t", None, "And then", "What?", "é!  ", "Ok.\n"]
    for conv in range(60):
        for turn in range(rng.randrange(1, 14)):
            if rng.random() < 0.9:
                text = f"{rng.choice(texts[4:])} {turn}." if rng.random() < 0.6 else rng.choice(texts)
                yield conv, turn * rng.choice([1, 1, 1, 1, 5]) + 100 * turn, rng.choice(["user", "assistant", "system", None, "", "tool"] + ["user", "assistant"] * 4), text
    yield 60, None, "user", "Hello."
    # Long ones: all from the user, all blank, nearly right, and changing midway.
    for turn in range(203):
        yield 61, turn, "user", f"{turn}!"
        yield 62, turn, "assistant", ""
        yield 63, turn, "ua"[turn % 2] if turn != 150 else "x", f"{turn}."
        yield 64, turn, "u" if turn > 90 else "ua"[turn % 2], "" if 40 < turn < 80 else f"{turn}."


def test_repairs_equal_a_search_over_all_edits(spark):
    rows = list(made_turns(random.Random(3)))
    df = spark.createDataFrame([(*r, 1, "c") for r in rows], SCHEMA)
    want = sorted(plain_report(rows))
    for chunk_turns in (3, 4096):
        assert sorted(map(tuple, repair_conversations(df, chunk_turns).collect())) == want


def test_repair_of_odd_tables(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()
    row = (None, 1, "user", "long " * 300_000 + ".", None, None)
    got = repair_conversations(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert [(r["conv_id"], r["duplicate"], r["audit"]) for r in got] == [(None, 1, "KDI")]
