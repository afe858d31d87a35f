"""Mixing of sources against the same rule worked out source by source."""

from __future__ import annotations

import re

from gaugeworks.llm import mixing


def targets_by_hand(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode())
    names += [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [n for n in names if n not in full]
        share = left / sum(weight[n] for n in open_) if open_ else 0
        over = [n for n in open_ if weight[n] * share > most * sizes[n]]
        if not over:
            return full | {n: weight[n] * share for n in open_}
        full |= {n: most * sizes[n] for n in over}
        left = sum(sizes.values()) - sum(full.values())


def made_documents(spark):
    """Invented texts: one large source, small ones, one without words and one without a name."""
    rows, sources = [], ["big"] * 60 + ["a", "b", "é", "B", None, "empty"]
    for i in range(4000):
        source = sources[i % len(sources)]
        text = None if i % 97 == 0 else "" if source == "empty" else "word x \n" * (i % 23)
        rows.append((i, text, source, "own", i))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, mix int")


def test_sources_reach_their_targets(spark):
    docs = made_documents(spark)
    plan = mixing.mix_plan(docs).collect()
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    sizes: dict = {}
    for r in plan:
        assert r["size"] == size[r.doc_id] and 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    want = targets_by_hand(sizes)
    assert abs(sum(want.values()) - sum(sizes.values())) < 1e-6
    for source, target in want.items():
        rows = [r for r in plan if r.source == source]
        assert all(abs(r.target - target) < 1e-6 and r.source_size == sizes[source] for r in rows)
        taken = sum(r["size"] * r.copies for r in rows)
        spread = sum(r["size"] ** 2 for r in rows) ** 0.5 / 2  # the most a fair draw can vary
        assert abs(taken - target) <= 4 * spread, source
    assert sorted(plan) == sorted(mixing.mix_plan(docs.repartition(7)).collect())


def test_the_mix_repeats_whole_rows(spark):
    docs = made_documents(spark)
    copies = {r.doc_id: r.copies for r in mixing.mix_plan(docs).collect() if r.source_size}
    mix = mixing.mix_documents(docs)
    assert mix.schema == docs.schema
    got: dict = {}
    for r in mix.collect():
        assert (r.row, r.mix) == ("own", r.doc_id)
        got[r.doc_id] = got.get(r.doc_id, 0) + 1
    assert got == {i: n for i, n in copies.items() if n}


def test_an_empty_table_and_texts_without_words(spark, nothing):
    assert mixing.mix_plan(nothing).count() == mixing.mix_documents(nothing).count() == 0
    blank = spark.createDataFrame([(1, None, None), (1, " ", "s")], "doc_id long, text string, source string")
    assert [(r.target, r.copies) for r in mixing.mix_plan(blank).collect()] == [(0.0, 0)] * 2
