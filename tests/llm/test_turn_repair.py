"""Conversation repair against an exhaustive search."""

import hashlib
import heapq
import itertools
import random
import re

import numpy as np

from pulsecube.llm.turn_repair import UNWANTED, cheapest_edits, repaired_turns, structure_reports

SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """Cost, letters and result of the best repair of (role, must_go, truncated) rows, by best-first search."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, letters, roles
        if (at, roles[-1:], len(roles) > 1) in done:
            continue
        done.add((at, roles[-1:], len(roles) > 1))

        def go(more, letter, at, role):
            if SOUND.fullmatch(roles + role) or SOUND.fullmatch(roles + role + "a") or SOUND.fullmatch(roles + role + "ua"):
                heapq.heappush(queue, (cost + more, letters + letter, at, roles + role))

        for role in "ua":
            go(3, "I", at, role)
        if at < len(rows):
            role, must_go, truncated = rows[at]
            go(4, "D", at + 1, "")
            if not must_go:
                go(3 * truncated, "K", at + 1, role)
                for other in "ua":
                    go(3 + 3 * truncated, "R", at + 1, other)


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(3)
    kinds = [(r, False, t) for r in "suax" for t in (0, 1)] + [("x", True, 0)]
    number = {("suax".index(r) + 4 * t if not gone else UNWANTED): (r, gone, t) for r, gone, t in kinds}
    cases = [list(c) for size in range(4) for c in itertools.product(number, repeat=size)]
    cases += [[rng.choice(list(number)) for _ in range(rng.randint(4, 23))] for _ in range(3000)]
    for case in cases:
        letters, cost = cheapest_edits(np.array(case, np.int8))
        assert (cost, "".join(letters)) == cheapest([number[kind] for kind in case])[:2], case


def plain_report(rows):
    """The report of one conversation, step by step; rows are (turn, role, text) in order."""
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    seen, faults = set(), []
    for _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    pairs = list(zip(rows, rows[1:]))
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in pairs)
    cost, letters, roles = cheapest([
        (row[1][:1] if row[1][:1] in ("s", "u", "a") else "x", fault in ("blank", "duplicate"), fault == "truncated")
        for row, fault in zip(rows, faults)])
    left, kept, lines = iter(rows), iter(roles), []
    for letter in letters:
        _, role, text = next(left) if letter != "I" else (None, None, "")
        if letter != "D":
            short = next(kept)
            lines.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[short]}:{text}")
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns():
    """Turns made up for the test, with every fault."""
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", "é", "Fine.  \n", "a:b\nc."]
    rows = {}
    for conv in range(300):
        size = rng.choice([0, 1, 2, 5, 9, 40])
        rows[conv] = [(turn, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(texts))
                      for turn in sorted(rng.sample(range(60), size))]
    return rows


def test_reports_and_repaired_turns(spark):
    rows = made_up_turns()
    flat = [(c, t, r, x, "k", 0) for c, turns in rows.items() for t, r, x in turns]
    flat += [(c, None, None, None, None, None) for c in rows]  # names the conversation only
    random.Random(1).shuffle(flat)
    turns = spark.createDataFrame(flat, "conv_id long, turn int, role string, text string, kind string, phase int")
    found = {row["conv_id"]: tuple(row)[1:] for row in structure_reports(turns).collect()}
    assert found == {conv: plain_report(turns) for conv, turns in rows.items()}

    edits = repaired_turns(turns).orderBy("conv_id", "place").collect()
    for conv, report in found.items():
        own = [e for e in edits if e["conv_id"] == conv]
        assert "".join(e["edit"] for e in own) == report[6]
        assert SOUND.fullmatch("".join(e["role"][0] for e in own if e["edit"] != "D"))


def test_nulls_ties_and_nothing(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert structure_reports(spark.createDataFrame([], schema)).count() == 0
    rows = {None: [(1, "user", "Hi."), (2, "assistant", "")], 2: [(None, "", "Hm."), (5, "user", "So?"), (5, "user", "So?")]}
    flat = [(conv, turn, role or None, text or None) for conv, turns in rows.items() for turn, role, text in turns]
    found = {row["conv_id"]: tuple(row)[1:] for row in structure_reports(spark.createDataFrame(flat, schema)).collect()}
    assert found == {conv: plain_report(turns) for conv, turns in rows.items()}
