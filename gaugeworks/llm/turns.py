"""Repair of conversations: the cheapest edits after which users and assistants take turns.

A conversation is a path through a lattice: one layer for each turn, and in it one node for each
place that the order of roles ``(s?(ua)+)?`` can be at. Arcs keep, rerole, delete or insert a
turn at a whole-number cost. An auction finds the shortest path: node prices rise while a path
extends and contracts. In the end the arcs whose cost equals the difference of their prices are
those of all cheapest repairs, and the alphabetically first of these is followed.

Turns are sorted over all partitions, so a conversation of any length is spread over many tasks.
The stretch of it that a partition holds is summed up by its cheapest way between any two places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from gaugeworks.llm.corpus import STEP_BYTES, steps
from gaugeworks.session import ensure_checkpoint_dir

WHITE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
# From each place in the order of roles: the place that a turn of each initial leads to.
# 0: nothing yet, 1: after the system's turn, 2: after a user's, 3: after an assistant's.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
# The end of a conversation: where it may end, after inserting what is missing.
END = 4
# Turns that one auction takes; longer stretches are put together from such blocks.
BLOCK = 32

TURN_SCHEMA = ("conv_id {}, place long, edit string, role string, text string, turn {}, "
               "initial string, fault string")


def next_role(place: int) -> str:
    """The role other than the system's that may follow; there is one at every place."""
    return next(r for r in STEPS[place] if r != "s")


def _arcs(code: str, place: int, last: bool) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost, turns consumed, next place) of a lattice node.

    ``code`` is the coming turn: '-' if it has to go, else its role's initial, as a capital if
    the text is truncated; '' behind the last turn.
    """
    if code:
        yield DELETE, DELETE_COST, 1, place
        if code != "-":
            extra = TRUNCATED_COST if code.isupper() else 0
            if code.lower() in STEPS[place]:
                yield KEEP, extra, 1, STEPS[place][code.lower()]
            yield REROLE, REROLE_COST + extra, 1, STEPS[place][next_role(place)]
    if code or last:
        yield INSERT, INSERT_COST, 0, STEPS[place][next_role(place)]
    if last and not code and place in COMPLETE:
        yield "", 0, 0, END


@lru_cache(maxsize=200_000)
def cheapest_edits(codes: str, start: int, stop: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way over ``codes`` from place ``start`` to ``stop``.

    Of several the one whose edits come first in ASCII. None if there is no way.
    """
    size, last = len(codes), stop == END
    arcs = {(i, p): [(edit, cost, (i + taken, to)) for edit, cost, taken, to
                     in sorted(_arcs(codes[i:i + 1], p, last))]
            for i in range(size + 1) for p in range(4)}
    arcs[size, END] = []
    origin, goal = (0, start), (size, stop)
    price = dict.fromkeys(arcs, 0)
    dearest = DELETE_COST * size + 2 * INSERT_COST + TRUNCATED_COST  # no way costs more
    path = [origin]
    while path[-1] != goal:
        node = path[-1]
        least, to = min(((cost + price[to], to) for _, cost, to in arcs[node]),
                        default=(dearest + 1, None))
        if price[node] < least:
            price[node] = min(least, dearest + 1)
            if price[origin] > dearest:
                return None
            if node != origin:
                path.pop()
        elif to is None or least > dearest:  # a dead end at its highest price
            path.pop()
        else:
            path.append(to)
    # Tight arcs lead along cheapest ways only, but some end before the goal: step back from these.
    trail, edits, dead = [(origin, iter(arcs[origin]))], [], set()
    while trail[-1][0] != goal:
        node, rest = trail[-1]
        for edit, cost, to in rest:
            if price[node] == cost + price[to] and to not in dead:
                trail.append((to, iter(arcs[to])))
                edits.append(edit)
                break
        else:
            dead.add(node)
            trail.pop()
            edits.pop()
    return price[origin] - price[goal], "".join(edits)


def route(pieces: list[dict], start: int, stop: int) -> list[int]:
    """The places between consecutive pieces on the cheapest way from ``start`` to ``stop``.

    A piece maps (place before, place after) to (cost, order of its edits among those from the
    same place). Edits of different ways over the same turns never begin with one another, so
    comparing piece by piece gives the alphabetically first way.
    """
    ahead = [{stop: 0}]
    for piece in reversed(pieces):
        best: dict[int, int] = {}
        for (a, b), (cost, _) in piece.items():
            if b in ahead[-1]:
                best[a] = min(best.get(a, cost + ahead[-1][b]), cost + ahead[-1][b])
        ahead.append(best)
    places = [start]
    for piece, rest in zip(pieces, ahead[-2::-1]):
        places.append(min((cost + rest[b], order, b) for (a, b), (cost, order) in piece.items()
                          if a == places[-1] and b in rest)[2])
    return places


def stretch_edits(codes: str, start: int, stop: int) -> tuple[int, str] | None:
    """:func:`cheapest_edits` for any number of turns, block by block."""
    if len(codes) <= BLOCK:
        return cheapest_edits(codes, start, stop)
    blocks = [codes[i:i + BLOCK] for i in range(0, len(codes), BLOCK)]
    pieces = [{(a, b): way for a in range(4) for b in ((stop,) if i == len(blocks) - 1 else range(4))
               if (way := cheapest_edits(block, a, b))} for i, block in enumerate(blocks)]
    try:
        places = route(pieces, start, stop)
    except ValueError:  # min() of nothing: no way leads there
        return None
    ways = [piece[a, b] for piece, a, b in zip(pieces, places, places[1:])]
    return sum(cost for cost, _ in ways), "".join(edits for _, edits in ways)


@dataclass
class Stretch:
    """Consecutive turns of one conversation within a partition."""

    conv: object
    parts: list[pa.RecordBatch]

    @property
    def codes(self) -> str:
        return "".join(c for p in self.parts for c in p.column("code").to_pylist())


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Stretch]:
    """The conversations of a sorted partition, one after the other."""
    held = None
    for batch in batches:
        at = 0
        for conv, run in groupby(batch.column("conv_id").to_pylist()):
            size = sum(1 for _ in run)
            if held is None or held.conv != conv:
                if held:
                    yield held
                held = Stretch(conv, [])
            held.parts.append(batch.slice(at, size))
            at += size
    if held:
        yield held


def _batch(schema: T.StructType, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(x, to_arrow_type(f.dataType)) for x, f in zip(columns, schema)],
                           names=schema.names)


def _partition() -> int:
    task = TaskContext.get()
    return task.partitionId() if task else 0


def _border_ways(turns: DataFrame) -> list:
    """The ways over each partition's first and last stretch: at most 40 rows a partition."""
    long = T.LongType()
    schema = T.StructType([turns.schema["conv_id"], *(
        T.StructField(x, long) for x in ("part", "nth", "a", "b", "cost", "order"))])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for last in stretches(b for b in batches if len(b)):
            first = first or last
        rows = []
        for nth, stretch in enumerate([first] if first is last else [first, last]):
            if stretch is None:
                continue
            codes = stretch.codes
            for a in range(4):
                ways = {b: way for b in range(5) if (way := stretch_edits(codes, a, b))}
                order = sorted(ways, key=lambda b: ways[b][1])
                rows += [(stretch.conv, _partition(), nth, a, b, ways[b][0], order.index(b)) for b in ways]
        yield _batch(schema, rows)

    return turns.select("conv_id", "code").mapInArrow(sum_up, schema).collect()


def _border_places(turns: DataFrame) -> dict[tuple[int, object], tuple[int, int]]:
    """Where the stretches of conversations that reach over partitions begin and end."""
    rows = sorted(_border_ways(turns), key=lambda r: (r["part"], r["nth"]))
    pieces = []
    for (part, _), ways in groupby(rows, key=lambda r: (r["part"], r["nth"])):
        ways = list(ways)
        pieces.append((part, ways[0]["conv_id"], {(w["a"], w["b"]): (w["cost"], w["order"]) for w in ways}))
    places = {}
    for conv, group in groupby(pieces, key=lambda p: p[1]):
        group = list(group)
        if len(group) > 1:
            inner = [{ab: way for ab, way in ways.items() if ab[1] != END} for *_, ways in group[:-1]]
            way = route([*inner, group[-1][2]], 0, END)
            places |= {(part, conv): ends for (part, *_), ends in zip(group, zip(way, way[1:]))}
    return places


def _lots(found: Iterator[Stretch]) -> Iterator[list[Stretch]]:
    """Stretches gathered to about STEP_BYTES."""
    lot, held = [], 0
    for stretch in found:
        lot.append(stretch)
        held += sum(p.nbytes for p in stretch.parts)
        if held > STEP_BYTES:
            yield lot
            lot, held = [], 0
    if lot:
        yield lot


def _apply_edits(codes: str, letters: str, place: int) -> tuple[list, list]:
    """For each edit the position of its turn (None for a new one) and its new role, if any."""
    at, rows, roles = 0, [], []
    for letter in letters:
        new = letter in (INSERT, REROLE)
        rows.append(None if letter == INSERT else at)
        roles.append(ROLES[next_role(place)] if new else None)
        if letter != DELETE:
            place = STEPS[place][next_role(place) if new else codes[at].lower()]
        at += letter != INSERT
    return rows, roles


def _edited(lot: list[Stretch], ends: list[tuple[int, int]], number: int) -> pa.RecordBatch:
    """The rows of a lot after its edits, numbered from ``number``."""
    letters, rows, roles, owner, size = [], [], [], [], 0
    for stretch, (start, stop) in zip(lot, ends):
        edits = stretch_edits(stretch.codes, start, stop)[1]
        at, new = _apply_edits(stretch.codes, edits, start)
        letters += edits
        rows += [None if x is None else x + size for x in at]
        roles += new
        owner += [size] * len(edits)
        size += sum(len(p) for p in stretch.parts)
    turns = pa.Table.from_batches([p for x in lot for p in x.parts]).combine_chunks()
    old = turns.take(pa.array(rows, pa.int64()))
    added = pc.equal(pa.array(letters, pa.string()), INSERT)
    whole = pa.table({
        "conv_id": turns["conv_id"].take(pa.array(owner, pa.int64())),
        "place": pa.array(range(number, number + len(letters)), pa.int64()),
        "edit": pa.array(letters, pa.string()),
        "role": pc.coalesce(pa.array(roles, old["role"].type), old["role"]),
        "text": pc.if_else(added, "", old["text"]),
        "turn": old["turn"], "initial": old["initial"], "fault": old["fault"]})
    return whole.combine_chunks().to_batches()[0]


def faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``fault``, ``initial`` and the lattice's ``code``.

    A turn's first fault counts: 'blank' (no character but white space; null), 'duplicate' (role
    and text came before in the conversation) or 'truncated' (the last character that isn't
    white space is none of ``.!?``).
    """
    bare = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    initial = F.left(F.coalesce("role", F.lit("")), F.lit(1))
    fault = (F.when(bare == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return turns.select("conv_id", "turn", "role", "text", initial.alias("initial"),
                        fault.alias("fault")).withColumn(
        "code", F.when(F.col("fault").isin("blank", "duplicate"), "-")
        .when(F.col("fault").isNotNull(), F.upper(known)).otherwise(known))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text).

    One row per edit, in the order of ``place`` within ``conv_id``: ``edit`` is K (keep), R
    (rerole to user or assistant), D (delete) or I (insert a turn without text); ``role`` and
    ``text`` are those after the edit; ``turn``, ``initial`` (of the role before) and ``fault``
    are null for inserted turns. The repaired conversation is all rows but the deleted ones.

    Turns are taken by ``turn``, null first, then by role and text. Null conversation ids are
    one conversation, a null role is unknown, a null text blank. Repeated rows are duplicates,
    other columns are left out and an empty table has no edits.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    head = F.substring("text", 1, 32)  # sorting samples its keys, so these stay short
    ordered = (faults(turns).repartitionByRange("conv_id", "turn", "role", head)
               .sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault") == "duplicate")
               .checkpoint())
    places = _border_places(ordered)
    kinds = [turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]
    schema = TURN_SCHEMA.format(*kinds)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _partition()
        number = part << 40
        for lot in _lots(stretches(b for b in batches if len(b))):
            edited = _edited(lot, [places.get((part, x.conv), (0, END)) for x in lot], number)
            number += len(edited)
            yield edited

    return ordered.mapInArrow(repair, schema)


def edit_cost(edit: Column, fault: Column) -> Column:
    """What an edit costs; a truncated turn that stays costs more."""
    cost = F.when(edit == DELETE, DELETE_COST).when(edit == INSERT, INSERT_COST).when(
        edit == REROLE, REROLE_COST).otherwise(0)
    return cost + F.when((fault == "truncated") & (edit != DELETE), TRUNCATED_COST).otherwise(0)


FAULTS = ("blank", "duplicate", "truncated")
REPORT = (*((c, T.LongType()) for c in ("gaps", *FAULTS, "illegal", "cost")),
          ("audit", T.StringType()), ("repaired_sha256", T.StringType()))
MAY_FOLLOW = {"su", "ua", "au"}


def _report_line(conv: object, rows: Iterator[tuple]) -> tuple:
    """One conversation's line, from its edits in order."""
    digest, audit, lead, total = sha256(), bytearray(), b"", 0
    found, before, illegal = dict.fromkeys(FAULTS, 0), None, 0
    first = last = None
    numbers = 0
    for _, _, edit, role, text, turn, initial, fault, cost in rows:
        audit += edit.encode()
        total += cost
        if edit != DELETE:
            digest.update(lead + f"{role or ''}:{text}".encode())
            lead = b"\n"
        if edit == INSERT:
            continue
        illegal += before is not None and before + initial not in MAY_FOLLOW
        before = initial
        if fault:
            found[fault] += 1
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
    gaps = 0 if first is None else last - first + 1 - numbers
    return conv, gaps, *found.values(), illegal, total, audit.decode(), digest.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """A line for each conversation of :func:`repair_turns`.

    gaps: turn numbers missing between the first and the last. blank, duplicate, truncated:
    turns with that fault. illegal: neighbours whose roles may not follow each other. audit:
    the edits' letters in order, and cost, what they cost. repaired_sha256: of the repaired
    conversation as lines of ``role:text``. A conversation's rows are streamed through one task,
    which keeps its digest and one byte for each edit.
    """
    schema = T.StructType([edits.schema["conv_id"], *(T.StructField(*c) for c in REPORT)])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in steps(batches) for r in zip(*(c.to_pylist() for c in b.columns)))
        lines = (_report_line(conv, group) for conv, group in groupby(rows, key=lambda r: r[0]))
        while some := list(islice(lines, 1000)):
            yield _batch(schema, some)

    return (edits.withColumn("cost", edit_cost(F.col("edit"), F.col("fault")).cast("long"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(report, schema))
