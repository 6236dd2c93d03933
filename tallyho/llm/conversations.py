"""Conversation structure repair by an auction algorithm for shortest paths.

A sound conversation is an optional system message followed by pairs of a user
and an assistant message. Every way to edit a conversation into that form is a
path through a lattice: a node is a number of messages read and the kind of
the last one written, an arc is one edit with its cost, always an integer.

The cheapest edits are found by auction. Every node has a price, at first too
low. A path grows from its origin along the arc of least cost plus price ahead.
Where a node's price is below that sum, the price rises to it and the path
steps back. When the path arrives, the prices along it are the true costs, and
the arcs that they make tight are those of cheapest repairs. The repair is
read off by following the tight arc that comes first in the alphabet.

The lattice is settled in blocks from the last message to the first, so the
work grows in proportion to the conversation. Messages are streamed in order:
a task holds one byte, a hash and four prices for each message of the
conversation it reads, and never its texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyho.llm.texts import SLICE_BYTES, text_slices

SPACES = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
# First fault of a message. Blank and duplicate ones must go.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# Kinds of the last message written: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# What an inserted or renamed message becomes after each kind, and what may be kept.
TURN = (USER, USER, ASSISTANT, USER)
ALLOWED = ((SYSTEM, USER), (USER,), (ASSISTANT,), (USER,))
COMPLETE = (NONE, ASSISTANT)

# Layers of the lattice settled at a time, and messages of a conversation whose repair is remembered.
BLOCK = 8
REMEMBERED = 64
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edits(role: int, fault: int, last: int) -> list[tuple[str, int, int, int]]:
    """Edits (letter, cost, messages read, kind written) open at a message, in alphabetical order."""
    found = [(DELETE, DELETE_COST, 1, last), (INSERT, INSERT_COST, 0, TURN[last])]
    if fault < BLANK:
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role in ALLOWED[last]:
            found.append((KEEP, extra, 1, role))
        found.append((REROLE, REROLE_COST + extra, 1, TURN[last]))
    return found


# By message code (role and fault) and kind of the last message written.
EDITS = [[_edits(code // 4, code % 4, last) for last in range(4)] for code in range(16)]
AFTER_LAST = [[(INSERT, INSERT_COST, 0, TURN[last])] for last in range(4)]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Least cost and letters of the repair of one conversation.

    ``codes`` has one byte for each message: four times its role (0 for an
    unknown one) plus its fault. Of equally cheap repairs, the letters are the
    first in ASCII order.
    """
    n = len(codes)
    price, settled = array("q", bytes(32 * (n + 1))), bytearray(4 * (n + 1))

    def best(node: int) -> tuple[int, int, str]:
        """Least cost plus price over the arcs from a node, where that arc leads, and its letter."""
        layer, last = divmod(node, 4)
        if layer == n and last in COMPLETE:
            return 0, -1, ""
        least = None
        for letter, cost, read, kind in EDITS[codes[layer]][last] if layer < n else AFTER_LAST[last]:
            ahead = 4 * (layer + read) + kind
            if least is None or cost + price[ahead] < least[0]:
                least = cost + price[ahead], ahead, letter
        return least

    def auction(origin: int) -> None:
        path = [origin]
        while True:
            node = path[-1]
            value, ahead, _ = best(node)
            if price[node] < value:
                price[node] = value
                if node != origin:
                    path.pop()
            elif ahead < 0 or settled[ahead]:
                break
            else:
                path.append(ahead)
        for node in path:
            settled[node] = 1

    for first in [n, *range((n - 1) // BLOCK * BLOCK, -1, -BLOCK)]:
        if first < n:
            end = min(n, first + BLOCK)
            price[4 * first : 4 * end] = array("q", [min(price[4 * end : 4 * end + 4])]) * (4 * (end - first))
        for last in range(4):
            if not settled[4 * first + last]:
                auction(4 * first + last)

    letters, node = [], 0
    while node >= 0:
        _, node, letter = best(node)
        letters.append(letter)
    return price[0], "".join(letters)


@lru_cache(maxsize=1 << 16)
def _known(codes: bytes) -> tuple[int, str]:
    return cheapest_edits(codes)


def _in_order(messages: DataFrame, *first: Column) -> DataFrame:
    """All messages of a conversation in one partition, by turn, then role and text."""
    return messages.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("text")
    )


def _report(rows: Iterable[tuple]) -> tuple:
    """The columns of REPORT for the messages (id, turn, role, blank, complete, key) of one conversation."""
    codes, seen, counts = bytearray(), set(), [0] * 4
    turns, low, high, before, illegal = 0, None, None, None, 0
    for _, turn, role, blank, complete, key in rows:
        if turn is not None and turn != high:
            turns, low, high = turns + 1, turn if low is None else low, turn
        if blank:
            fault = BLANK
        elif (role, key) in seen:
            fault = DUPLICATE
        else:
            fault = SOUND if complete else TRUNCATED
            seen.add((role, key))
        counts[fault] += 1
        initial = (role or "")[:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        codes.append(4 * ROLES.get(initial, 0) + fault)
    gaps = 0 if low is None else high - low + 1 - turns
    find = _known if len(codes) <= REMEMBERED else cheapest_edits
    return gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegal, *find(bytes(codes))


def repair_reports(messages: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it and its cheapest repair.

    ``messages`` has conv_id, turn, role and text. Messages are taken by turn,
    those without one first, then by role and text. ``blank``, ``duplicate`` and
    ``truncated`` count the first fault of each message: nothing but spaces or
    null; role and text seen earlier in the conversation; no ``.``, ``!`` or ``?``
    at the end. ``gaps`` is the number of turns missing between the first and the
    last, ``illegal`` the number of neighbours that break the order of roles.

    ``cost`` and ``audit`` are the cheapest edits: Keep (0), Rerole to user or
    assistant (2), Delete (3, required for blank and duplicate messages), Insert
    an empty message (2), and 1 more for each truncated message left. Rows
    without a conv_id are one conversation; roles other than system, user and
    assistant go by their first letter. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.rtrim(text, F.lit(SPACES))
    read = _in_order(messages.select("conv_id", "turn", "role", "text")).select(
        "conv_id", "turn", "role", (F.length(trimmed) == 0).alias("blank"),
        F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("complete"), F.unhex(F.md5(text)).alias("key"),
    )

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((conv, *_report(group)) for conv, group in groupby(rows, key=itemgetter(0)))

    return _map_rows(read, run, REPORT)


def _repaired(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[int | None, str, str, str]]:
    """The messages (turn, role, text, edit) that the edits leave of those of one conversation."""
    last = NONE
    for letter in audit:
        turn, role, text = None, NAMES[TURN[last]], ""
        if letter != INSERT:
            _, turn, own, text, _ = next(rows)
            if letter == DELETE:
                continue
            role = own if letter == KEEP else role
        last = ROLES[role[0]]
        yield turn, role, text, letter


def _beside_reports(messages: DataFrame) -> DataFrame:
    """The messages of each conversation in order, after one row that holds its report."""
    names = [f.name for f in StructType.fromDDL(REPORT)]
    reports = repair_reports(messages).select("conv_id", F.struct(*names).alias("report"))
    rows = messages.select("conv_id", "turn", "role", "text").unionByName(reports, allowMissingColumns=True)
    return _in_order(rows, F.col("report").isNull())


def repaired_messages(messages: DataFrame) -> DataFrame:
    """The messages of all repaired conversations, as ``repair_reports`` decides.

    ``place`` counts from 1, ``edit`` is K for a kept message, R for one with a new
    role and I for an inserted one, which has no turn. Conversations of which
    nothing is left have no rows.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, group in groupby(rows, key=itemgetter(0)):
            *_, report = next(group)
            for place, message in enumerate(_repaired(report["audit"], group), 1):
                yield conv, place, *message

    return _map_rows(_beside_reports(messages), run, "place long, turn long, role string, text string, edit string")


def repair_digests(messages: DataFrame) -> DataFrame:
    """The columns of ``repair_reports`` with repaired_sha256: the hash of the repaired lines ``role:text``."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, group in groupby(rows, key=itemgetter(0)):
            *_, report = next(group)
            digest, between = hashlib.sha256(), ""
            for _, role, text, _ in _repaired(report["audit"], group):
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv, *report.values(), digest.hexdigest()

    return _map_rows(_beside_reports(messages), run, f"{REPORT}, repaired_sha256 string")


def _map_rows(df: DataFrame, run: Callable[[Iterator[tuple]], Iterator[tuple]], added: str) -> DataFrame:
    """``run`` over the rows of each partition, a few megabytes at a time; conv_id comes first in and out."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(added)])
    arrow, text = to_arrow_schema(schema), df.columns.index("text") if "text" in df.columns else None

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for b in batches for part in (text_slices(b, text) if text else [b]))
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), arrow.types, strict=True)], schema=arrow)

        held, size = [], 0
        for row in run(row for part in parts for row in zip(*(c.to_pylist() for c in part.columns), strict=True)):
            held.append(row)
            size += 100 + sum(len(value) for value in row if isinstance(value, str))
            if size > SLICE_BYTES:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    return df.mapInArrow(work, schema)
