"""Tokenise by distinct chunk: texts are cut where no token can cross, each distinct chunk is
encoded once, and its ids are joined back by position."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeworks.llm.corpus import ragged, raw

# Distinct chunks that one Python worker keeps from step to step (two generations of this size).
KEPT_CHUNKS = 300_000


class ChunkTable:
    """The ids of distinct chunks, as little-endian unsigned 32-bit. Those used lately stay
    for the next step."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], kept: int = KEPT_CHUNKS):
        self._encode, self._kept = encode, kept
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def ids(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``chunks`` in a row, and how many each has."""
        found = [self._new.get(c) or self._old.get(c) for c in chunks]
        missing = [i for i, x in enumerate(found) if x is None]
        for i, ids in zip(missing, self._encode([chunks[i] for i in missing])):
            found[i] = ids
        if len(self._new) + len(missing) > self._kept:
            self._old, self._new = self._new, {}
        self._new.update(zip(chunks, found))
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.uint32), lengths


def _encode_positions(data: np.ndarray, ends: np.ndarray, starts: np.ndarray,
                      table: ChunkTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts cut at ``starts`` (text starts included), and the n + 1 id offsets."""
    if len(data) == 0:
        return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
    offsets = np.append(starts, len(data)).astype(np.int32)
    cut = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    distinct = cut.dictionary_encode()
    codes = distinct.indices.to_numpy(zero_copy_only=False)
    flat, lengths = table.ids(distinct.dictionary.to_pylist())
    first = np.cumsum(lengths) - lengths
    ids = ragged(flat, first[codes], lengths[codes])
    upto = np.append(0, np.cumsum(lengths[codes]))
    return ids, upto[np.searchsorted(starts, ends)]


def _with_text_starts(cuts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    mark = np.zeros(size + 1, bool)
    mark[cuts] = True
    mark[ends] = True
    return np.flatnonzero(mark[:size])


def _white_space_cuts(data: np.ndarray) -> np.ndarray:
    """Positions where a run of ASCII white space begins, and with it a new pre-token.

    After a character that might itself be white space outside ASCII (lead bytes C2 and
    E1 to E3) no cut is made: the chunk is only longer, the ids stay the same.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    high = at[data[at - 1] >= 0x80]
    lead2, lead3 = data[np.maximum(high - 2, 0)], data[np.maximum(high - 3, 0)]
    unsure = high[(lead2 == 0xC2) | ((lead3 >= 0xE1) & (lead3 <= 0xE3))]
    return np.setdiff1d(at, unsure, assume_unique=True) if len(unsure) else at


# Distinct chunks that are encoded in one string, with a special token between them.
ENCODED_TOGETHER = 512
# A word of Latin letters with marks behind it: two pre-tokens that need no normalising but case.
PLAIN = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
PROBES = [" The", "the", " Été,", "straße.", " a!?", "Ab", " naïve;"]


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself where it can be
    printed, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class BpeEncoder:
    """Encodes chunks with a ``tokenizers`` file.

    The library spends most of its time around the merges, on normalising and offsets. Plain
    words go to its merge model directly, if probes show that this gives the same ids. Others
    are encoded many at a time: special tokens end what stands before them, so one put
    between chunks keeps these apart in a single call.
    """

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(model.decode())
        self._merges = self._library.model
        added = {i: t.content for i, t in self._library.get_added_tokens_decoder().items()}
        self._mark, self._between = max(added.items())
        self._letters = _byte_letters()
        self._marks: dict[str, list[int]] = {}
        whole = list(self._joined(PROBES))
        self._plain = next((f for f in (self._cased, self._lowered)
                            if [f(*PLAIN.fullmatch(p).groups()) for p in PROBES] == whole), None)

    def _pre_token(self, text: str) -> list[int]:
        return [t.id for t in self._merges.tokenize(
            text.encode().decode("latin-1").translate(self._letters))]

    def _marked(self, word: str, marks: str) -> bytes:
        ids = self._pre_token(word)
        if marks:
            if marks not in self._marks:
                self._marks[marks] = self._pre_token(marks)
            ids += self._marks[marks]
        return array("I", ids).tobytes()

    def _cased(self, space: str, word: str, marks: str) -> bytes:
        return self._marked(space + word, marks)

    def _lowered(self, space: str, word: str, marks: str) -> bytes:
        return self._marked(word.lower(), marks)

    def _joined(self, chunks: list[str]) -> Iterator[bytes]:
        for at in range(0, len(chunks), ENCODED_TOGETHER):
            some = chunks[at:at + ENCODED_TOGETHER]
            joined = self._library.encode_batch_fast([self._between.join(some)], add_special_tokens=False)
            ids = np.array(joined[0].ids, np.uint32)
            stops = np.flatnonzero(ids == self._mark)
            if len(stops) != len(some) - 1:  # a chunk has the special token itself
                for x in self._library.encode_batch_fast(some, add_special_tokens=False):
                    yield np.array(x.ids, np.uint32).tobytes()
                continue
            flat = ids.tobytes()
            for start, stop in zip([0, *(4 * stops + 4).tolist()], [*(4 * stops).tolist(), len(flat)]):
                yield flat[start:stop]

    def __call__(self, chunks: list[str]) -> list[bytes]:
        plain = [self._plain and PLAIN.fullmatch(c) for c in chunks]
        others = self._joined([c for c, m in zip(chunks, plain) if not m])
        return [self._plain(*m.groups()) if m else next(others) for m in plain]


@lru_cache(maxsize=2)
def bpe_table(model: bytes) -> ChunkTable:
    """The chunk table of a ``tokenizers`` file, kept for all tasks of one Python worker."""
    return ChunkTable(BpeEncoder(model))


def bpe_ids(text: pa.Array, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text as the ``tokenizers`` library gives them without special tokens.

    Holds for models whose pre-tokens take white space only at their start or drop it, as
    byte-level and word-end BPE do. Returns all ids and the n + 1 offsets of the texts.
    """
    data, ends = raw(text)
    starts = _with_text_starts(_white_space_cuts(data), ends, len(data))
    return _encode_positions(data, ends, starts, bpe_table(model))


@lru_cache(maxsize=2)
def piece_model(model: bytes):
    """(processor, chunk table) of a SentencePiece model, kept for all tasks of one worker."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = any("▁" in sp.id_to_piece(i).lstrip("▁") for i in range(sp.get_piece_size()))
    marker = sp.piece_to_id("▁")

    def encode(chunks: list[str]) -> Iterator[bytes]:
        # The processor puts a marker in front of what it gets, in place of the first space.
        for ids in sp.encode([c[1:] for c in chunks], num_threads=1):
            yield array("I", ids or [marker]).tobytes()

    return sp, None if crossing else ChunkTable(encode)


def piece_ids(text: pa.Array, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text as the SentencePiece processor gives them, without begin and end.

    Where no piece has a white-space marker after another character, a text's pieces are
    those of its marked words one by one. A model with such pieces encodes whole texts.
    """
    sp, table = piece_model(model)
    if table is None:
        found = [np.array(x, np.uint32) for x in sp.encode(text.to_pylist(), num_threads=1)]
        return (np.concatenate([np.zeros(0, np.uint32), *found]),
                np.append(0, np.cumsum([len(x) for x in found], dtype=np.int64)))
    text = pc.replace_substring(text.cast(pa.string()), "▁", " ")  # the marker itself
    lead = pc.if_else(pc.equal(pc.binary_length(text), 0), "", " ")
    data, ends = raw(pc.binary_join_element_wise(lead, text, ""))
    space = data == 32
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return _encode_positions(data, ends, _with_text_starts(cuts, ends, len(data)), table)
