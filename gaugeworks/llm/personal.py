"""Personal data in texts: patterns with checks, and a semi-Markov conditional random field for
forms that the patterns miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.llm.corpus import documents, steps
from gaugeworks.llm.semicrf import OUTSIDE, SemiMarkov, spans_of

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
LABELS = ("", *KINDS)
LONGEST = 5  # words of the longest entity that the field looks for
AROUND = 3  # words before and after a candidate that it sees

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can't begin inside a run of digits: what fails at the run's start fails there too.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
Span = tuple[int, int, str]  # start, end (exclusive) in code points, kind


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Leftmost non-overlapping addresses, found from their @ in one pass over the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            free = match.end()
            yield start, free, "email"
        else:
            free = at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Addresses, IPv4 numbers, card and phone numbers, by start and then by kind."""
    found = list(_emails(text))
    if DIGIT.search(text):
        found += [(*m.span(), "ip") for m in IP.finditer(text)
                  if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) < 4 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            if 12 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in PHONE.finditer(text)
                  if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], PATTERN_KINDS.index(s[2])))


# Words before "at" and a site's name that are no one's mailbox.
PLACED = ("available", "found", "us", "me", "it", "look", "online", "live", "hosted", "site", "page", "more",
          "is", "are", "was", "were", "and", "or", "details", "published", "read", "shop", "here", "information")
NO_MAILBOX = re.compile(rf"\W*(?:{'|'.join(PLACED)})\s+(?:at|@)\s", re.I)
# What the field knows about a whole span. Each test takes the span's text.
SPAN_TESTS = [
    lambda s: "@" in s or "(at)" in s.lower() or "[at]" in s.lower() or " at " in s.lower(),
    lambda s: " dot " in s.lower() or "(dot)" in s.lower() or "[dot]" in s.lower(),
    lambda s: bool(re.fullmatch(r"\W*[\w.%+-]+ ?[(\[]?(?:at|@)[)\]]? ?[\w-]+(?: ?[(\[]?(?:dot|\.)[)\]]? ?[\w-]+)+\W*", s, re.I)),
    lambda s: bool(re.fullmatch(r"\W*\d{1,3}(?:\s?(?:\.|\[\.\]|\(\.\))\s?\d{1,3}){3}\W*", s)),
    lambda s: bool(re.fullmatch(r"\W*(?:\(?\d{2,4}\)?[ ./-]+)?\d{3}[ .-]\d{4}\W*", s)),
    lambda s: bool(re.fullmatch(r"\W*00\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}\W*", s)),
    lambda s: bool(re.fullmatch(r"\W*\d{4}(?:[ ._/-]?\d{4}){3}\W*", s)) and luhn(digits_of(s)),
    lambda s: bool(re.fullmatch(r"[\"'(\[]?(?=\S*\d)(?=\S*[A-Za-z])[A-Za-z0-9+/_=-]{20,}[\"')\].,;]*", s)),
    lambda s: bool(re.search(r"(?:token|key|secret|password|passwd)\w*[=:]\S{8,}", s, re.I)),
    lambda s: bool(re.search(r"\s", s)),
    lambda s: not any(c.isdigit() for c in s),
    lambda s: 12 <= len(digits_of(s)) <= 19,
    lambda s: 7 <= len(digits_of(s)) <= 11,
    lambda s: 0 < len(digits_of(s)) < 7,
    lambda s: s.isalpha(),
    lambda s: bool(NO_MAILBOX.match(s)),
]
# Words just before a span that speak for a kind, one feature each.
CUES = [r"token|key|secret|password|passwd|api", r"phone|tel|call|fax|mobile", r"card|visa|credit",
        r"\bip\b|address|host|server", r"e?-?mail|contact|write", r"[=:]$"]
CUE_PATTERNS = [re.compile(c, re.I) for c in CUES]
FEATURES = 1 + len(SPAN_TESTS) + len(CUES) + LONGEST


def span_features(words: list[str], a: int, b: int) -> list[int]:
    """Indices of the features of words[a:b]: always on, tests of the span, cues, length."""
    text, before = " ".join(words[a:b]), " ".join(words[max(0, a - 2):a])
    on = [0, *(1 + i for i, test in enumerate(SPAN_TESTS) if test(text))]
    on += [1 + len(SPAN_TESTS) + i for i, cue in enumerate(CUE_PATTERNS) if before and cue.search(before)]
    return [*on, FEATURES - LONGEST + b - a - 1]


CANDIDATE = re.compile(r"[0-9@]|^[(\[]?(?:at|dot)[)\]]?$", re.I)
# Texts and words without a hint are left: digits, "at" and "dot" in brackets, "dot", an @ outside an
# address, "at" before a dotted name, and keys or passwords that are assigned.
MARKS = (r"[0-9]|[(\[](?:at|dot)[)\]]|(?<![\w.%+-])@|@(?![\w-])|"
         r"(?:token|key|secret|password|passwd)\w*[=:]\S{8}")
HINT = re.compile(rf"{MARKS}|\bdot\b|\bat\s+[\w-]+\.\w", re.I)
HINTED = re.compile(rf"{MARKS}|^dot$", re.I)
DOTTED = re.compile(r"[\w-]+(?:\.[a-z0-9]|(?<=[A-Z0-9])\.[A-Z])")  # not "home.Then"
WORD = re.compile(r"\S+")


def _core(word: str) -> bool:
    return bool(CANDIDATE.search(word))


def training_examples(seed: int = 7, count: int = 800
                      ) -> list[tuple[list[str], list[tuple[int, int, int]]]]:
    """Made-up sentences with entities in forms that patterns miss, and with harmless numbers.

    All names, numbers and keys are random; words and the true segments of each sentence.
    """
    rng = np.random.default_rng(seed)
    pick = lambda *x: x[rng.integers(len(x))]
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("abcdefghiklmnoprstuvwxyz"), rng.integers(1, 10)))

    def card() -> str:
        base = digits(15)
        return next(base + str(d) for d in range(10) if luhn(base + str(d)))

    def entity() -> tuple[str, str]:
        kind = pick(*KINDS)
        if kind == "email":
            at, dot = pick((" at ", " dot "), (" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "."),
                           (" at ", "."), (" at ", "."), (" @ ", "."), (" @", "."), ("@ ", "."))
            return kind, f"{word()}x{pick('', digits(2))}{at}{word()}{dot}{pick('com', 'org', 'net')}"
        if kind == "ip":
            return kind, pick("[.]", "(.)").join(str(x) for x in rng.integers(0, 256, 4))
        if kind == "card":
            c = card()
            return kind, pick(".", "_", "/").join([c[:4], c[4:8], c[8:12], c[12:]])
        if kind == "phone":
            return kind, pick(f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
                              f"{digits(3)}.{digits(3)}.{digits(4)}", f"001 {digits(3)} {digits(3)} {digits(4)}")
        if rng.random() < 0.2:
            letters = "".join(rng.choice(list("abcdefghiklmnoprstuvwxyz"), rng.integers(8, 24)))
            return kind, f"{pick('password', 'token', 'api_key', 'secret')}{pick('=', ':')}{letters}"
        return kind, pick('"{}"', "{}").format("".join(rng.choice(list("0123456789abcdef"), 40)))

    def harmless() -> str:
        return pick(digits(4), f"{digits(2)}.{digits(2)}.{digits(4)}", f"{digits(1)},{digits(3)}",
                    f"v{digits(1)}.{digits(1)}.{digits(2)}", f"{digits(2)}%", digits(16), digits(9),
                    f"{digits(4)}-{digits(2)}-{digits(2)}", f"{word()} at {word()}", digits(7), "at", "dot",
                    f"{digits(4)}/{digits(4)}", f"{digits(3)} {digits(3)}", f"{digits(2)}:{digits(2)}",
                    f"{pick(*PLACED)} {pick('at', '@')} {word()}.{pick('com', 'org', 'net')}",
                    f"@{word()}", f"{word()} @ {word()}", f"{word()}={word()}")

    out = []
    for _ in range(count):
        words, truth = [], []
        for _ in range(rng.integers(1, 4)):
            words += [word() for _ in range(rng.integers(1, 5))]
            if rng.random() < 0.5:
                words += harmless().split()
                continue
            kind, text = entity()
            if rng.random() < 0.4 or (kind == "secret" and not re.search("[=:]", text)):
                words += {"email": ["mail"], "ip": ["host"], "card": ["card"], "phone": ["phone"],
                          "secret": pick(["token", "="], ["api_key:"], ["password", "="])}[kind]
            truth.append((len(words), len(words) + len(text.split()), LABELS.index(kind)))
            words += (text + pick("", "", ".", ",")).split()
        words += [word()] if rng.random() < 0.5 else []
        inside = {i for a, b, _ in truth for i in range(a, b)}
        truth += [(i, i + 1, OUTSIDE) for i in range(len(words)) if i not in inside]
        out.append((words, sorted(truth)))
    return out


@lru_cache(maxsize=1)
def trained_field() -> SemiMarkov:
    """The field, trained once where the job starts and shipped to the tasks."""
    examples = [(len(words), spans_of(words, LONGEST, span_features, _core), truth)
                for words, truth in training_examples()]
    return SemiMarkov(len(LABELS), FEATURES).fit(examples, rounds=3)


def _stretches(text: str, taken: list[Span]) -> Iterator[list[re.Match]]:
    """Words around the places that may hold an entity, cut at the spans that are ``taken``."""
    words = list(WORD.finditer(text))
    near = np.zeros(len(words) + 1, np.int64)
    for i, m in enumerate(words):
        named = m[0].lower() == "at" and i + 1 < len(words) and DOTTED.match(words[i + 1][0])
        if named or HINTED.search(m[0]):
            near[max(0, i - AROUND)] += 1
            near[min(len(words), i + AROUND + 1)] -= 1
    blocked = iter([*taken, (len(text) + 1, len(text) + 2, "")])
    block = next(blocked)
    part: list[re.Match] = []
    for m, on in zip(words, np.cumsum(near[:-1]) > 0):
        while block[1] <= m.start():
            block = next(blocked)
        if on and m.end() <= block[0]:
            part.append(m)
        elif part:
            yield part
            part = []
    if part:
        yield part


def field_spans(text: str, taken: list[Span], field: SemiMarkov) -> list[Span]:
    """The field's entities in what the spans ``taken`` leave of a text."""
    found = []
    for part in _stretches(text, taken) if HINT.search(text) else ():
        words = [m[0] for m in part]
        for a, b, y in field.best(len(words), spans_of(words, LONGEST, span_features, _core)):
            if y != OUTSIDE:
                start, end = part[a].start(), part[b - 1].end()
                bare = text[start:end].lstrip("\"'")
                start = end - len(bare)
                if bare := bare.rstrip("\"'.,;:!?"):
                    found.append((start, start + len(bare), LABELS[y]))
    return found


SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("kind", T.StringType()), T.StructField("pattern", T.BooleanType())]))


def find_personal(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: start and end (exclusive, in code points), kind, and whether a
    pattern found it, in the order of start and kind.

    Kinds: email, ip, card, phone and, from the field alone, secret (keys and passwords). A null
    text has no spans; repeated rows are searched each; an input column ``spans`` is replaced.
    """
    keep = [f for f in docs.schema.fields if f.name.lower() != "spans"]
    schema = T.StructType([*keep, T.StructField("spans", SPANS)])
    field = trained_field()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                                   ("pattern", pa.bool_())]))
        for batch in batches:
            rows = []
            for text in batch.column(batch.schema.get_field_index("text")):
                text = text.as_py() or ""
                known = pattern_spans(text)
                spans = [(*s, True) for s in known] + [
                    (*s, False) for s in field_spans(text, known, field)]
                rows.append(sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))
            yield pa.record_batch([*batch.columns, pa.array(rows, kind)],
                                  names=[*batch.schema.names, "spans"])

    return docs.select([f.name for f in keep]).mapInArrow(find, schema)


def mask_personal(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, in the columns of ``docs``.

    Overlapping spans become one mask of the first kind. A null text stays null. Only ``text`` and
    ``n_chars`` change; other columns may have any name.
    """
    found = find_personal(docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("own")))
    # Each span leaves the text between it and the furthest end before it, then its mask.
    step = F.aggregate(
        "spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("upto")),
        lambda acc, s: F.when(s["start"] < acc["upto"], F.struct(
            acc["text"].alias("text"), F.greatest(acc["upto"], s["end"]).alias("upto"))).otherwise(
            F.struct(F.concat(acc["text"], F.substring(F.col("text"), acc["upto"] + 1, s["start"] - acc["upto"]),
                              F.lit("["), s["kind"], F.lit("]")).alias("text"), s["end"].alias("upto"))))
    masked = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.concat(
        step["text"], F.substring(F.col("text"), step["upto"] + 1, F.length("text"))))
    out = found.withColumn("text", masked)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select([new.get(c, F.col("own")[c]).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many spans of each pattern, a digest of these, and all spans."""
    found = find_personal(documents(spark, root).select("doc_id", "text"))
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("spans", lambda s: s["pattern"])
    of_kind = lambda kind: lambda s: s["kind"] == kind
    return found.select(
        "doc_id", *[F.size(F.filter(base, of_kind(k))).cast("long").alias(f"n_{k}")
                    for k in PATTERN_KINDS],
        F.sha2(F.array_join(F.transform(base, line), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", line), ",").alias("spans"))
