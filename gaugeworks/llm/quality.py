"""Line-first cleaning: lines that are no prose are removed, and documents that lose too much
of their text are rejected."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm.corpus import documents, steps
from gaugeworks.llm.words import WHITE, split_words, window_hashes

SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Phrases of page furniture; a line of at most ``boilerplate_words`` words that has one fails.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie (?:policy|settings)|accept (?:all )?cookies|enable javascript|"
    r"javascript is disabled|click here|subscribe to our|skip to content|lorem ipsum|page not found",
    re.IGNORECASE)
# Phrases of page furniture that prose has too: 'The ferry is powered by two electric motors.'
AMBIGUOUS = re.compile(
    r"\b(?:terms of (?:use|service)|privacy policy|read more|sign up|sign in|log ?in to|"
    r"share (?:this|on)|back to top|powered by)\b", re.IGNORECASE)
FULL_SENTENCE = re.compile(r"(?<![.…])[.!?。！？][\"'”’»)\]]*$")  # "..." ends a teaser
SENTENCE_END = tuple(".!?…:;\"'”’»)。！？")
SEPARATORS = {"|", "»", "›", "·", "•", ">", "/", "::", "-", "–"}


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the text that a document may lose."""

    short_words: int = 4  # a line of fewer words needs a sentence's end
    separator_share: float = 0.2  # of its words: navigation
    symbol_share: float = 0.1  # of its characters: noise
    shout_share: float = 0.7  # of its words in capitals or with doubled marks: advertising
    shout_words: int = 6
    stutter_share: float = 0.5  # of its words like the one before: generated filler
    boilerplate_words: int = 30
    phrase_share: float = 0.3  # of a sentence's words in ambiguous phrases: page furniture
    lost_share: float = 0.5  # of a document's word characters

    def passes(self, line: str) -> bool:
        """Whether a line with a word is prose. A line that ends a sentence needs only be
        free of navigation, noise, advertising and boilerplate."""
        words = line.split()
        n = len(words)
        if n < self.short_words and not line.rstrip().endswith(SENTENCE_END):
            return False
        if sum(map(line.count, SYMBOLS)) > self.symbol_share * len(line):
            return False
        if n > 2 and sum(w in SEPARATORS for w in words) > self.separator_share * n:
            return False
        if n >= self.shout_words and sum(map(eq, words, words[1:])) > self.stutter_share * n:
            return False
        if n >= self.shout_words and ("!!" in line or "??" in line or line.upper() == line):
            loud = sum(w.endswith(("!!", "??")) or (len(w) > 2 and w.isupper()) for w in words)
            if loud > self.shout_share * n:
                return False
        if n > self.boilerplate_words:
            return True
        if BOILERPLATE.search(line):
            return False
        phrases = sum(len(p.split()) for p in AMBIGUOUS.findall(line))
        return not phrases or (phrases <= self.phrase_share * n and bool(FULL_SENTENCE.search(line)))


MEASURES = {"n_words": T.LongType(), "word_chars": T.LongType(), "n_symbols": T.LongType(),
            "n_dup_lines": T.LongType(), "n_repeat_words": T.LongType(),
            "base_failed": T.BooleanType(), "lost_share": T.DoubleType(), "kept": T.BooleanType(),
            "clean_text": T.StringType()}


def _repeated_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its words, and how many lie in a window of WINDOW words found twice or more."""
    words = split_words(text)
    windows, first = window_hashes(words.hashes(), words.ends, WINDOW)
    owner = words.owners()
    # The text goes into the key, so that only repeats inside one text count.
    key = windows + owner[first].astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(owner) + 1, np.int64)
    np.add.at(edge, first[twice], 1)
    np.add.at(edge, first[twice] + WINDOW, -1)
    covered = np.cumsum(edge[:-1]) > 0
    return words.counts, np.bincount(owner[covered], minlength=len(text))


def _lines(text: str, rules: LineRules) -> tuple[int, int, str]:
    """(lines equal to an earlier one, word characters in failed lines, text of the lines left)."""
    seen: set[str] = set()
    repeats = lost = 0
    left = []
    for line in text.split("\n"):
        if bare := line.strip(WHITE):
            repeats += line in seen
            seen.add(line)
            if not rules.passes(bare):
                lost += len(bare) - sum(map(bare.count, WHITE))
                continue
        left.append(line)
    return repeats, lost, text if lost == 0 else "\n".join(left)


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with the columns of MEASURES: counts, the verdict and the text without failed lines.

    A document fails at once (``base_failed``) with under 20 words or with over 30 % of its
    words in repeated windows; else ``kept`` is false if the failed lines held more than
    ``rules.lost_share`` of its word characters. A null text has no words and fails. Input
    columns named like a measure are replaced; repeated rows are judged each.
    """
    keep = [f for f in docs.schema.fields if f.name.lower() not in MEASURES]
    schema = T.StructType([*keep, *(T.StructField(k, v) for k, v in MEASURES.items())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            column = batch.column(batch.schema.get_field_index("text"))
            n_words, repeated = _repeated_words(column)
            texts = column.to_pylist()
            chars = np.array([len(t) - sum(map(t.count, WHITE)) for t in texts], np.int64)
            symbols = [sum(map(t.count, SYMBOLS)) for t in texts]
            repeats, lost, left = zip(*(_lines(t, rules) for t in texts))
            failed = (n_words < 20) | (100 * repeated > 30 * n_words)
            share = np.array(lost) / np.maximum(chars, 1)
            yield pa.record_batch(
                [*batch.columns, n_words, chars, pa.array(symbols, pa.int64()),
                 pa.array(repeats, pa.int64()), repeated, failed, share,
                 ~failed & (share <= rules.lost_share), pa.array(left, pa.string())],
                names=[*batch.schema.names, *MEASURES])

    return docs.select([f.name for f in keep]).mapInArrow(clean, schema)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with their failed lines removed, in the columns of ``docs``.

    Only ``text`` and ``n_chars`` change; other columns may have any name. Documents without text
    fail, and repeated rows pass or fail alike.
    """
    own = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("own"))
    cleaned = clean_lines(own, rules).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return cleaned.select([new.get(c, F.col("own")[c]).alias(c) for c in docs.columns])


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of words, symbols and repeats, and whether it is kept."""
    measures = [c for c in MEASURES if c not in ("lost_share", "clean_text")]
    return clean_lines(documents(spark, root).select("doc_id", "text")).select("doc_id", *measures, "lost_share")
