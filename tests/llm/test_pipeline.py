"""The pipeline's result from end to end, and operators on tables with columns named like their own."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeworks.llm import jaccard, passages, personal, quality
from gaugeworks.llm.corpus import tokenizer_file
from gaugeworks.llm.packing import BYTE_BPE


def prose(rng: random.Random, sentences: int = 12) -> str:
    """Invented sentences, one to a line."""
    word = lambda: "".join(rng.choice(("ka", "lo", "mi", "ne", "ru", "ta", "vi")) for _ in range(rng.randint(1, 4)))
    return "\n".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def made():
    """Texts by id: clean ones, an exact and a near copy, junk, and made-up personal data."""
    rng = random.Random(8)
    texts = {i: prose(rng) for i in range(20)}
    texts[20] = texts[3]
    texts[21] = texts[4].replace(texts[4].split()[50], "changed", 1)
    texts[22] = "home | about | contact\n" * 40
    texts[23] = None
    texts[24] = texts[5] + "\nWrite to ann.example@mail.test today, please do."
    texts[25] = prose(rng) + "\nWrite to bob.example@mail.test today, please do."
    return texts


def test_pipeline_keeps_one_of_each_clean_text(spark, made, tmp_path):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in made.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(
        3).write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_str(tokenizer_file(BYTE_BPE).decode())
    got: dict[int, list[int]] = {}
    for r in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: (r.doc_id, r.start)):
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    # Of copies the larger id stays; 24 is nearly a copy of 5.
    want = {i: t for i, t in made.items() if i not in (3, 4, 5, 22, 23)}
    for i, name in ((24, "ann"), (25, "bob")):
        want[i] = want[i].replace(f"{name}.example@mail.test", "[email]")
    assert {i: library.decode(ids[:-1]) for i, ids in got.items()} == want


def test_columns_may_have_any_name(spark, made):
    names = ["kept", "n_words", "spans", "own", "clean_text", "kept_id", "component_id", "groups"]
    rows = [(i, t, *(f"{n}{i}" for n in names)) for i, t in made.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    for operator in (quality.clean_documents, personal.mask_personal, jaccard.drop_similar):
        out = operator(docs)
        found = out.collect()
        assert out.columns == docs.columns and len(found) > 15
        assert all(r[n] == f"{n}{r.doc_id}" for r in found for n in names), operator.__name__


def test_the_smallest_id_keeps_a_passage_however_rows_lie(spark):
    rng = random.Random(9)
    passage = " ".join(prose(rng, 20).split())
    rows = [(i, f"{prose(rng, 3)} {passage} {prose(rng, 3)}") for i in range(6)]
    for parts in (1, 3, 6):
        rng.shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found = passages.repeated_passages(docs).collect()
        assert {r.doc_id for r in found if r.kept} == {0} and {r.first_doc_id for r in found} == {0}
        assert {r.doc_id for r in found} == set(range(6))
    assert passages.repeated_passages(docs.limit(0)).count() == 0
