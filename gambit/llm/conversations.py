"""Repair the structure of conversations with the cheapest edits.

A conversation should be an optional system turn, then user and assistant turns
in alternation. Equal neighbouring rows are taken as one run: its effect on the
cost of every state is the power of one small min-plus matrix, built from cached
squares. The choices are then unrolled, and give an audit trail of one letter for
each edit: (D)elete, (I)nsert, (K)eep, (R)erole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.llm import texts

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn. A repaired conversation ends in 0 or 3.
EXPECTED = "uuau"
AFTER = (2, 2, 3, 2)
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 40
SPACES = " \t\n\x0b\f\r"

Costs = tuple[int, ...]


def _after_inserts(costs: Costs) -> Costs:
    """Costs of the states when turns may be inserted first."""
    for _ in range(3):
        costs = tuple(min(c, INSERT + costs[AFTER[q]]) for q, c in enumerate(costs))
    return costs


END = _after_inserts((0, 99, 99, 0))


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of a row in alphabetical order. Its symbol is its role's initial, in upper case if truncated, or ``-`` if it must go."""
    edits = [("D", DELETE, state)]
    if symbol != "-":
        extra = TRUNCATED if symbol.isupper() else 0
        if symbol.lower() == EXPECTED[state]:
            edits.append(("K", extra, AFTER[state]))
        elif symbol.lower() == "s" and state == 0:
            edits.append(("K", extra, 1))
        edits.append(("R", extra + REROLE, AFTER[state]))
    return edits


@lru_cache
def _power(symbol: str, k: int) -> np.ndarray:
    """Min-plus matrix of 2**k rows of one symbol: cost of getting from one state to another."""
    if k:
        half = _power(symbol, k - 1)
        return np.minimum((half[:, :, None] + half[None, :, :]).min(axis=1), NEVER)
    unit = [tuple(0 if q == to else NEVER for q in range(4)) for to in range(4)]
    rows = [_after_inserts(tuple(min(c + cost[n] for _, c, n in _edits(symbol, q)) for q in range(4))) for cost in unit]
    return np.array(rows, np.int64).T


@lru_cache(1 << 16)
def _before(symbol: str, count: int, costs: Costs) -> Costs:
    """Costs to the end before ``count`` rows of one symbol, from those after them, less the smallest."""
    found = np.array(costs, np.int64)
    for k in range(count.bit_length()):
        if count >> k & 1:
            found = (_power(symbol, k) + found).min(axis=1)
    return tuple((found - found.min()).tolist())


@lru_cache(4096)
def _unroll(symbol: str, count: int, costs: Costs, state: int) -> tuple[str, int]:
    """(edits, next state): the first in the alphabet of the cheapest edits of a run, by halves."""
    if count > 1:
        half = count // 2
        left, state = _unroll(symbol, half, _before(symbol, count - half, costs), state)
        right, state = _unroll(symbol, count - half, costs, state)
        return left + right, state
    here = _after_inserts(tuple(min(c + costs[n] for _, c, n in _edits(symbol, q)) for q in range(4)))
    done = ""
    while True:
        options = [*_edits(symbol, state), ("I", INSERT, None)]
        for edit, cost, then in sorted(options):
            if here[state] == cost + (here[AFTER[state]] if then is None else costs[then]):
                break
        done += edit
        if then is not None:
            return done, then
        state = AFTER[state]


def cheapest_edits(symbols: str) -> str:
    """The cheapest edits of a conversation; of several, the first in the alphabet. One letter for each row, and one for each insert."""
    codes = np.frombuffer(symbols.encode("ascii"), np.uint8)
    begins = np.flatnonzero(np.diff(codes, prepend=0)).tolist()
    runs = [(symbols[a], b - a) for a, b in zip(begins, [*begins[1:], len(symbols)])]
    # The costs of states differ by a few inserts at most, so a byte holds each.
    behind = np.empty((len(runs), 4), np.uint8)
    costs = END
    for k in range(len(runs) - 1, -1, -1):
        behind[k] = costs
        costs = _before(*runs[k], costs)
    state, edits = 0, []
    for (symbol, count), costs in zip(runs, behind):
        done, state = _unroll(symbol, count, tuple(costs.tolist()), state)
        edits.append(done)
    return "".join(edits) + "I" * (END[state] // INSERT)


def _faulty(text: Column) -> Column:
    rest = F.rtrim(text, F.lit(SPACES))
    return F.when(rest == "", "blank").when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), "truncated")


STREAM = ["conv_id", "second", "part", "turn", "role", "fault", "text"]
REPAIRED = "conv_id {id}, turn {turn}, role string, text string, fault string, edit string, new_role string"


def repair_conversations(rows: DataFrame) -> DataFrame:
    """All rows in the order of their conversations, each with its first fault and its edit, and the rows to insert.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Null
    roles and texts count as one space. A row is ``blank``, a ``duplicate`` of an
    earlier one of equal role and text, ``truncated`` if it does not end with
    ``.``, ``!`` or ``?``, or without fault. ``new_role`` is null for deleted rows;
    inserted ones have null ``role`` and ``turn``. Rows of one turn are
    ordered by role and text (by its first 32 characters, then its hash); those
    without a turn come first.

    Only one conversation's symbols and edits are held at a time, a byte each: rows come
    twice, first as symbols, then with their texts, which stream through.
    """
    spark = rows.sparkSession
    texts.bound_batches(spark)
    filled = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    marked = filled.withColumn("start", F.left("text", F.lit(32))).withColumn("hash", F.unhex(F.md5("text"))).withColumn("fault", _faulty(F.col("text")))
    place = ["turn", "role", "start", "hash"]
    narrow = marked.select("conv_id", *place, "fault")
    # The first row of each text comes just before its own symbol; a symbol without it is a duplicate.
    first = narrow.groupBy("conv_id", "role", "start", "hash").agg(F.expr("min(struct(turn)).turn").alias("turn"))
    stream = (
        first.withColumns({"second": F.lit(False), "part": F.lit(0)})
        .unionByName(narrow.withColumns({"second": F.lit(False), "part": F.lit(1)}), allowMissingColumns=True)
        .unionByName(marked.withColumns({"second": F.lit(True), "part": F.lit(1)}), allowMissingColumns=True)
    )
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stream.repartition(n, "conv_id").sortWithinPartitions("conv_id", "second", *place, "part")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return ordered.select(*STREAM).mapInArrow(_repair, REPAIRED.format(id=kinds["conv_id"], turn=kinds["turn"]))


class _Repair:
    """Edits the rows of one conversation: first ``note`` takes all of them, then ``edit`` each again with its text."""

    def __init__(self, conv) -> None:
        self.conv, self.symbols, self.repeated, self.fresh = conv, bytearray(), bytearray(), False
        self.edits, self.at, self.row, self.state = None, 0, 0, 0

    def note(self, is_first_mark: bool, role: str, fault: str | None) -> None:
        if is_first_mark:
            self.fresh = True
            return
        repeated = not self.fresh and fault != "blank"
        initial = role[:1] if role[:1] in ("u", "a", "s") else "o"
        self.symbols += b"-" if repeated or fault == "blank" else (initial.upper() if fault else initial).encode()
        self.repeated.append(repeated)
        self.fresh = False

    def inserts(self) -> Iterator[tuple]:
        while self.at < len(self.edits) and self.edits[self.at] == "I":
            yield self.conv, None, None, "", None, "I", ROLES[EXPECTED[self.state]]
            self.state, self.at = AFTER[self.state], self.at + 1

    def edit(self, turn, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        if self.edits is None:
            self.edits = cheapest_edits(self.symbols.decode())
        yield from self.inserts()
        edit = self.edits[self.at]
        new_role = None if edit == "D" else role if edit == "K" else ROLES[EXPECTED[self.state]]
        yield self.conv, turn, role, text, "duplicate" if self.repeated[self.row] else fault, edit, new_role
        if edit != "D":
            self.state = 1 if edit == "K" and role[:1] == "s" else AFTER[self.state]
        self.at, self.row = self.at + 1, self.row + 1


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        out: list[tuple] = []
        for conv, second, part, turn, role, fault, text in zip(*(batch.column(c).to_pylist() for c in STREAM)):
            if current is None or conv != current.conv:
                if current:
                    out += current.inserts()
                current = _Repair(conv)
            if second:
                out += current.edit(turn, role, text, fault)
            else:
                current.note(part == 0, role, fault)
        yield _batch(out, batch)
    if current:
        yield _batch(list(current.inserts()), batch)


def _batch(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    kinds = [like.schema.field("conv_id").type, like.schema.field("turn").type, *[pa.string()] * 5]
    columns = zip(*rows) if rows else [[]] * 7
    names = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


REPORT = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of what ``repair_conversations`` gives: its faults, edits and a digest of the result.

    ``gaps`` counts the turns missing between the first and the last, ``illegal``
    the neighbours that do not follow each other in a sound conversation. The
    digest is SHA-256 over ``role:text`` of the repaired rows, joined by newlines.
    """
    return repaired.mapInArrow(_summarise, REPORT.format(id=repaired.schema["conv_id"].dataType.simpleString()))


class _Summary:
    def __init__(self, conv) -> None:
        self.conv, self.digest, self.audit, self.cost = conv, hashlib.sha256(), [], 0
        self.faults = {None: 0, "blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.first, self.last, self.illegal, self.role, self.begun = 0, None, None, 0, None, False

    def add(self, turn, role, text, fault, edit, new_role) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if role is not None:
            self.faults[fault] += 1
            self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
            if turn is not None and turn != self.last:
                self.turns += 1
                self.first = turn if self.first is None else self.first
                self.last = turn
        if new_role is not None:
            self.digest.update(f"{chr(10) * self.begun}{new_role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = [self.faults[f] for f in ("blank", "duplicate", "truncated")]
        return self.conv, gaps, *counts, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split(" ")[0] for part in REPORT.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.string()] * 2
    current, kind = None, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [kind, *kinds])], names)

    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv != current.conv:
                if current:
                    done.append(current.row())
                current = _Summary(conv)
            current.add(*row)
        if done:
            yield batch_of(done)
    if current:
        yield batch_of([current.row()])
