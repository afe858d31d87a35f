"""Token alignment against direct calls of both libraries and a search over all token pairs."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from gaugeworks.llm import alignment
from gaugeworks.llm.corpus import tokenizer_file
from gaugeworks.llm.packing import BYTE_BPE
from gaugeworks.llm.pieces import PIECE_MODEL


@pytest.fixture(scope="module")
def models():
    return tokenizer_file(BYTE_BPE), tokenizer_file(PIECE_MODEL)


def token_spans(text: str, models) -> tuple[list, list] | None:
    """(id, start, stop) of both libraries' tokens, each found by the text that ids stand for."""
    byte = {}
    for code in (*range(128), *range(128, 0x800), 0x800, *range(0x1000, 0x10000, 0x1000), *range(0x10000, 0x110000, 0x10000)):
        if not 0xD800 <= code < 0xE000:
            shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
            byte |= dict(zip(shown[0][0], chr(code).encode()))
    first = Tokenizer.from_str(models[0].decode())
    first.encode_special_tokens = True
    sp = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    found = []
    for tokens in ([(i, bytes(byte[c] for c in first.id_to_token(i)))
                    for i in first.encode(" " + text, add_special_tokens=False).ids],
                   [(i, bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i)
                     else sp.id_to_piece(i).replace("▁", " ").encode()) for i in sp.encode(text)]):
        if b"".join(b for _, b in tokens) != (" " + text).encode():
            return None
        at = np.append(0, np.cumsum([len(b) for _, b in tokens])).tolist()
        found.append([(i, a, b) for (i, _), a, b in zip(tokens, at, at[1:])])
    return tuple(found)


def by_hand(texts: dict, models) -> dict:
    links, lines = {}, {}
    for key, text in texts.items():
        spans = token_spans(text, models) if text else None
        a, b = spans or ([], [])
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, start, stop in side if low <= start and stop <= high)
                           for side in (a, b)) for low, high in zip([0, *ends], ends)]
        links[key] = [(i, j) for i, s, e in a for j, u, v in b if s < v and u < e]
        lines[key] = (len(a), len(b), len(groups), sha256(";".join(groups).encode()).hexdigest() if groups else "")
    count = Counter(pair for pairs in links.values() for pair in pairs)
    best: Counter = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return {key: (*line[:3], len(links[key]), sum(count[x] == best[x[1]] for x in links[key]),
                  sum(count[x] for x in links[key]), line[3]) for key, line in lines.items()}


TEXTS = [None, "", " ", "a", "naïve café", "▁ marker", "two  spaces \n\n and\tmore ", "<|endoftext|> is text <s>",
         "日本語のテキスト。", "x" * 300, "🙂🙂 ok", "one\ntwo\nthree four\nfive six\r\nseven " * 12,
         "line\nbreaks\nonly\n" * 20, "▁" + " far from here" * 30, "of of of of " * 25]


@pytest.mark.parametrize("range_bytes", [alignment.RANGE_BYTES, 24])
def test_alignment_equals_the_search_over_all_pairs(spark, models, range_bytes):
    texts = dict(enumerate(TEXTS + TEXTS[4:8]))
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, pairs int")
    blocks = alignment.aligned_blocks(docs, *models, range_bytes=range_bytes)
    rows = alignment.rate_documents(blocks, alignment.id_links(blocks, 32000)).collect()
    want = by_hand(texts, models)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(texts)


def test_fragments_join_in_any_order(models):
    both = alignment.tokenizers(*models)
    spans = token_spans("Inter\nnational naïve\nunaligned words " * 6, models)
    cuts = [(0, 0), (5, 9), (6, 9), (20, 11), (len(spans[0]), len(spans[1]))]
    parts = []
    for (a, b), (a_to, b_to) in zip(cuts, cuts[1:]):
        ids = [np.array([i for i, *_ in side], np.uint32) for side in (spans[0][a:a_to], spans[1][b:b_to])]
        parts.append(alignment.fragment(alignment.Tokens(*ids, spans[0][a][1], spans[1][b][1]), both))
    join = lambda x, y: alignment.join_fragments(x, y, both)
    one, two, three, four = parts
    results = [join(join(join(one, two), three), four), join(one, join(two, join(three, four))),
               join(join(one, two), join(three, four))]
    whole = alignment.fragment(alignment.Tokens(*(np.array([i for i, *_ in side], np.uint32) for side in spans)), both)
    for found in results:
        assert (found.closed.groups, found.closed.count) == (whole.closed.groups, whole.closed.count)
        assert found.closed.pairs.tolist() == whole.closed.pairs.tolist()


def test_an_empty_table_has_no_blocks(spark, models, nothing):
    blocks = alignment.aligned_blocks(nothing, *models)
    assert alignment.rate_documents(blocks, alignment.id_links(blocks, 32000)).count() == 0
