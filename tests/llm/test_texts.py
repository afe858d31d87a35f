"""Copies, similar documents, quality, passages, notices, personal data and scores against brute force."""

from __future__ import annotations

import collections
import math
import random
import re

import duckdb
import pytest

from gaugeworks.llm import classlm, exact, jaccard, licences, passages, personal, quality
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies_match_sql(spark, docs, nothing, texts):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", list(texts.items()))
    got = exact.exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "digest")
    want = con.execute(exact.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(want)
    left = exact.drop_exact_copies(docs.unionByName(docs))  # repeated rows leave one
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r[0] for r in want if r[3])
    assert exact.exact_groups(nothing).count() == exact.drop_exact_copies(nothing).count() == 0


def similar(texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(lower(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = {k: a if v == b else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_groups_match_all_pairs(docs, nothing, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()}
    want = similar(texts)
    assert got == want
    assert len({v[1] for v in want.values()}) < len(exact.exact_groups(docs).where("kept").collect())
    assert jaccard.similar_groups(nothing).count() == 0


def test_similar_groups_of_many_edited_copies(spark):
    """Copies with one to eight edits each, many of them alike: most links aren't with one centre."""
    rng = random.Random(3)
    texts = {}
    for size in (90, 200):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        edits = [(rng.randrange(size), rng.choice(("", "new", "new words", "other"))) for _ in range(12)]
        for _ in range(110):
            words = list(base)
            for at, word in rng.sample(edits, rng.randint(1, 3)) + [
                    (rng.randrange(size), f"x{rng.randrange(10**6)}") for _ in range(rng.randint(0, 5))]:
                words[at] = word
            texts[len(texts)] = " ".join(words[:size - rng.choice((0, 0, 0, 5, 9))])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    want = similar(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()} == want
    assert 2 < len({v[1] for v in want.values()}) < 150


def test_similar_groups_of_a_small_table_take_few_stages(spark):
    """Each stage writes files for every partition, however few rows there are."""
    words = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(words[:30 + i % 3] + [f"x{i // 3}"] * 3 + words[31:]) for i in range(9)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spark.sparkContext.setJobGroup("similar", "small table")
    try:
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = {s for j in status.getJobIdsForGroup("similar") for s in status.getJobInfo(j).stageIds}
    assert got == similar(texts)
    assert 0 < len(stages) < 220, len(stages)


def test_quality_counts_and_verdicts(docs, nothing, texts):
    got = {r.doc_id: r for r in quality.clean_lines(docs).collect()}
    for i, t in texts.items():
        w = WORD.findall(t or "")
        grams = collections.Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if grams[tuple(w[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
    assert quality.clean_lines(nothing).count() == 0


@pytest.mark.parametrize("line, good", [
    ("The committee met on Tuesday and agreed on a plan.", True), ("Of.", True),
    ("Home | About | News | Contact | Imprint", False), ("Menu", False),
    ("BUY!! NOW!! THE!! BEST!! OFFER!! EVER!! MADE!!", False),
    ("w### x*** y%%% z$$$", False), ("Please accept all cookies to go on.", False),
    ("The ferry is powered by two electric motors and crosses the sound every hour.", True),
    ("Members of the club can sign in at the desk before the meeting starts.", True),
    ("They design in wood and spread more colour than others", True),
    ("Powered by WordPress.", False), ("Sign in to leave a comment.", False),
    ("Read more about the history of the town and its people...", False),
    ("Home page of the town, share on your favourite network", False)])
def test_line_rules(line, good):
    assert quality.LineRules().passes(line) is good


def test_passages_that_repeat_are_found_and_others_left(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))
    shared = prose(55)
    rows = [(i, f"{prose(90)} {shared} {prose(40)}" if i % 3 == 0 else prose(150)) for i in range(30)]
    found = passages.repeated_passages(spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {i for i, _ in rows if i % 3 == 0}
    text = dict(rows)
    assert all(text[r.doc_id][r.start:r.start + r.size] in f" {shared} " or r.size < 400 for r in found)
    assert sum(r.kept for r in found) < len(found)


def test_licence_notice_with_a_changed_word(spark):
    text = "Ünder: " + licences.TEMPLATES[2][1].replace("merge", "join") + " and more."
    rows = [(1, text), (2, "He was granted a licence to fish."), (3, None), (4, "See. Licensed under CC BY-NC 4.0.")]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.licence) for r in got] == [(1, "MIT"), (4, "CC-BY-NC-4.0")]
    assert 0.9 < got[0].coverage < 1 and text[got[0].start:].startswith("Permission is")
    assert rows[3][1][got[1].start:got[1].end] == "Licensed under CC BY-NC 4.0."


@pytest.mark.parametrize("notice, licence", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("This work is licensed under a Creative Commons Attribution (CC BY) 4.0 International License.", "CC-BY-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
     "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution Share Alike 3.0 Unported License.",
     "CC-BY-SA-3.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
     "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
     "CC-BY-ND-4.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("it under the terms of the GNU Lesser General Public License as published by the Free Software "
     "Foundation, either version 3 of the License, or (at your option) any later version.", "LGPL-3.0"),
    ("Released under the BSD License.", "BSD"), ("Released under the Foo License.", None),
    ("This work is licensed under the GNU General Public License, version 9.", None)])
def test_one_word_tells_licences_apart(spark, notice, licence):
    rows = spark.createDataFrame([(1, f"See below. {notice} Thanks.")], "doc_id long, text string")
    got = [(r.licence, r.start, r.end) for r in licences.scan_licences(rows).collect()]
    assert [g[0] for g in got] == ([licence] if licence else [])
    assert all((start, end) == (11, 11 + len(notice)) for _, start, end in got)


def plain_spans(text):
    """The patterns as single regular expressions with their checks."""
    number = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(*m.span(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(number(m)) <= 19 and personal.luhn(number(m))]
    found += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(number(m)) <= 15]
    return sorted(found, key=lambda s: (s[0], personal.PATTERN_KINDS.index(s[2])))


def test_pattern_spans_match_the_expressions():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("a@.1 2-+(é30_%x9") for _ in range(rng.randrange(40)))
        assert personal.pattern_spans(text) == plain_spans(text)


def test_field_finds_held_out_forms():
    field = personal.trained_field()
    hits = wrong = missed = 0
    for words, truth in personal.training_examples(seed=99, count=200):
        spans = personal.spans_of(words, personal.LONGEST, personal.span_features, personal._core)
        got = {s for s in field.best(len(words), spans) if s[2]}
        want = {s for s in truth if s[2]}
        hits, wrong, missed = hits + len(got & want), wrong + len(got - want), missed + len(want - got)
    assert hits > 150 and wrong + missed < 0.05 * hits


# Made up for the test: nobody's address or password.
@pytest.mark.parametrize("text, found", [
    ("Please write to jane at example.com about the garden.", ["jane at example.com"]),
    ("You may ask jane at example.org.", ["jane at example.org"]),
    ("Please write to jane @ example.com about the garden.", ["jane @ example.com"]),
    ("Please write to jane @example.com about the garden.", ["jane @example.com"]),
    ("Then log on with password=correcthorse and wait.", ["password=correcthorse"]),
    ("The whole list is available at example.com for members.", []),
    ("We met at noon and looked at the river.", [])])
def test_forms_without_digits_reach_the_field(text, found):
    spans = personal.field_spans(text, personal.pattern_spans(text), personal.trained_field())
    assert [text[a:b] for a, b, _ in spans] == found


def test_masks_replace_personal_data(spark):
    # Made up for the test: nobody's address, number or key.
    rows = [(1, "Mail é jo@x.example.com or +1 (555) 555-0100.", 5), (2, "Nothing here.", 13), (3, None, None)]
    out = personal.mask_personal(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    got = {r.doc_id: r for r in out.collect()}
    assert got[1].text == "Mail é [email] or [phone]." and got[1].n_chars == len(got[1].text)
    assert got[2].text == "Nothing here." and got[3].text is None


def test_scores_count_exactly_and_beat_single_words(spark):
    rng = random.Random(2)
    tongues = [["".join(rng.choice(s) for _ in range(4)) for _ in range(60)] for s in ("abcd", "efgh", "ijkl")]
    rows = [(i, " ".join(rng.choices(rng.choice(tongues), k=80)) if i else None, i % 5 == 1) for i in range(300)]
    got = classlm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    count = collections.Counter(w for _, t, held in rows if not held for w in [*WORD.findall(t or ""), None])
    total, text = sum(count.values()), {i: t for i, t, _ in rows}
    for r in got:
        words = [*WORD.findall(text[r.doc_id] or ""), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert (r.n_tokens, r.train_tokens) == (len(words), total) and math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.3 * sum(r.n_tokens for r in held)
    empty = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert classlm.score_texts(empty).count() == 0


def test_rare_words_are_clustered_by_their_own_neighbours(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(8))
    tongues = [([word() for _ in range(10)], [word() for _ in range(2500)]) for _ in range(4)]
    rows = []
    for i in range(1500):  # each of the 10,000 rare words has about 1/24,000 of all tokens
        often, rare = tongues[i % 4]
        rows.append((i, " ".join(rng.choice(x) for _ in range(100) for x in (often, rare)), i % 5 == 1))
    got = classlm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    held = got.where("held_out").collect()
    assert sum(r.score - r.base_score for r in held) > 0.75 * sum(r.n_tokens for r in held)


def test_personal_data_counts_every_kind(spark):
    rows = personal.personal_data(spark, data_dir("odd")).collect()
    listed = collections.Counter(s.split(":")[0] for r in rows for s in r.spans.split(",") if s)
    for kind in personal.PATTERN_KINDS:
        assert 0 < sum(r[f"n_{kind}"] for r in rows) <= listed[kind]
