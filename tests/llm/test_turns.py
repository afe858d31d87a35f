"""Conversation repair against trying every sequence of edits. All chat turns are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from gaugeworks.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def every_repair(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """(cost, edits, repaired text) of the cheapest repair of one or two turns."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("D" if not bare or (role, text) in seen else "" if bare[-1] in ".!?" else "T")
        seen.add((role, text))
    best = (99, "", "")
    moves = [letter + role for letter in "DIKR" for role in "ua"]
    for edits in (e for n in range(len(rows) + 4) for e in product(moves, repeat=n)):
        letters = "".join(e[0] for e in edits)
        if len(letters) - letters.count("I") != len(rows):
            continue
        cost, out, left = 0, [], iter(zip(rows, faults))
        for letter, role in edits:
            new = {"u": "user", "a": "assistant"}[role]
            cost += {"I": 3, "D": 4, "R": 3, "K": 0}[letter]
            if letter == "I":
                out.append((new, ""))
                continue
            (old, text), fault = next(left)
            if letter != "D":
                cost += {"D": 99, "T": 3, "": 0}[fault]
                out.append((new if letter == "R" else old, text))
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
            best = min(best, (cost, letters, "\n".join(f"{r}:{t}" for r, t in out)))
    return best


def report_of(spark, rows):
    edits = turns.repair_turns(spark.createDataFrame(rows, SCHEMA))
    return {r.conv_id: r for r in turns.repair_report(edits).collect()}


def test_repairs_are_the_cheapest_and_first_in_ascii(spark):
    rng, rows, want = random.Random(1), [], {}
    for conv in range(60):
        made = [(rng.choice(("system", "user", "assistant", "tool", "")),
                 rng.choice(("Yes.", "No!", "and then", " \n", "", "a b? ")))
                for _ in range(rng.randint(1, 2))]
        want[conv] = every_repair(made)
        rows += [(conv, i if i else None, role, text, 0) for i, (role, text) in enumerate(made)]
    rng.shuffle(rows)
    got = report_of(spark, rows)
    for conv, (cost, edits, text) in want.items():
        line = got[conv]
        assert (line.cost, line.audit) == (cost, edits), conv
        assert line.repaired_sha256 == sha256(text.encode()).hexdigest()


def test_faults_gaps_and_illegal_neighbours(spark):
    rows = [(1, None, "user", "Hi.", 0), (1, 2, "user", "Hi.", 0), (1, 5, "assistant", "So", 0),
            (1, 5, "assistant", None, 0), (1, 9, None, "Well?", 0), (None, 3, "user", "Hi.", 0)]
    got = report_of(spark, rows)
    line = got[1]
    assert (line.gaps, line.blank, line.duplicate, line.truncated, line.illegal) == (5, 1, 1, 1, 3)
    assert got[None].audit == "KI"
    assert report_of(spark, []) == {}


def test_a_conversation_over_many_partitions(spark):
    rng = random.Random(2)
    rows = [(7, i, rng.choice(("user", "assistant", "system")), f"Turn {rng.randrange(900)}" + rng.choice((".", "")), 0)
            for i in range(1500)] + [(c, 0, "user", "Hi.", 0) for c in range(5)]
    data = spark.createDataFrame(rows, SCHEMA)
    codes = "".join(r.code for r in turns.faults(data.where("conv_id = 7")).orderBy("turn").collect())
    cost, edits = turns.cheapest_edits(codes, 0, turns.END)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repaired = turns.repair_turns(data)
        assert len({r.place >> 40 for r in repaired.where("conv_id = 7").collect()}) > 4
        line = turns.repair_report(repaired).where("conv_id = 7").first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (line.cost, line.audit) == (cost, edits)


@pytest.mark.parametrize("start, stop", [(2, 0), (1, 1), (3, 2), (0, 1)])
def test_ways_between_any_places(start, stop):
    assert (turns.cheapest_edits("uXa", start, stop) is None) == ((start, stop) in {(2, 0), (0, 1)})
