"""Token ids, files and packing against direct calls of the tokenizer libraries."""

from __future__ import annotations

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from gaugeworks.llm import packing, pieces, tokenfiles
from gaugeworks.llm.corpus import tokenizer_file


def bpe(name, texts, end):
    library = Tokenizer.from_str(tokenizer_file(name).decode())
    return {i: [*library.encode(t or "", add_special_tokens=False).ids, end] for i, t in texts.items()}


def ids_of(value) -> list[int]:
    return np.frombuffer(value, "<u4").tolist()


def test_pieces_equal_the_library_and_decode(docs, nothing, texts):
    model = tokenizer_file(pieces.PIECE_MODEL)
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()}
    for i, text in texts.items():
        ids = sp.encode(text or "", add_bos=True, add_eos=True)
        assert (ids_of(got[i].ids), got[i].text) == (ids, sp.decode(ids))
    assert pieces.encode_pieces(nothing, model).count() == 0


def test_every_bit_width_round_trips():
    rng = np.random.default_rng(0)
    for bits in range(1, 33):
        ids = rng.integers(0, 2**bits, 1000, dtype=np.uint64).astype(np.uint32)
        assert (tokenfiles.unpack_ids(tokenfiles.pack_ids(ids, bits), bits, 1000) == ids).all()


def test_token_files_hold_all_documents_in_order(docs, nothing, texts, tmp_path):
    model = tokenizer_file(tokenfiles.WORD_BPE)
    files = tokenfiles.write_token_files(docs, model, str(tmp_path / "t"), tokenfiles.WORD_BPE_SIZE, 2)
    got = sorted(tokenfiles.read_token_files(files).collect())
    want, start = [], 0
    for i, ids in sorted(bpe(tokenfiles.WORD_BPE, texts, 2).items()):
        want.append((i, start, ids))
        start += len(ids)
    assert [(r.doc_id, r.start, ids_of(r.ids)) for r in got] == want
    first = tokenfiles.TokenFile(files.orderBy("shard").first().path)
    assert first.document(3).tolist() == want[3][2]  # random access
    empty = tokenfiles.write_token_files(nothing, model, str(tmp_path / "e"), tokenfiles.WORD_BPE_SIZE, 2)
    assert tokenfiles.read_token_files(empty).count() == 0


def test_packed_pieces_cover_each_document_once(docs, nothing, texts):
    model = tokenizer_file(packing.BYTE_BPE)
    rows = packing.pack_documents(docs, model, capacity=64).collect()
    whole = bpe(packing.BYTE_BPE, texts, 0)
    got: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.doc_tokens == len(whole[r.doc_id])
        got[r.doc_id] += ids_of(r.ids)
    assert got == whole
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert sum(n < 64 for n in filled.values()) <= docs.rdd.getNumPartitions()
    assert packing.pack_documents(nothing, model).count() == 0


def test_like_costs_meet_in_a_sequence():
    sizes = np.array([60, 60, 4, 4] + [8] * 16)
    dealt = packing.balanced_sequences(sizes, capacity=64)
    assert dealt[:, 2].sum() == sizes.sum() and len(set(dealt[:2, 3])) == 2
