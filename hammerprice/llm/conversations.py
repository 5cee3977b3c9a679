"""Repair of conversations with missing, repeated, empty or mislabelled turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Every
way to repair one is a path through a lattice whose nodes say how many turns are done and who spoke last. A bidirectional
Dijkstra search finds the cheapest paths: one heap works from the beginning, one from the end, until
no cheaper or equally cheap meeting is left. Of equally cheap repairs the one whose audit comes first counts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Who spoke last. Turns of others can't be kept.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
OTHER = 0
#: Who has to speak next, if it isn't the system.
NEXT = (USER, USER, ASSISTANT, USER)
BEFORE = tuple(tuple(q for q in range(4) if NEXT[q] == speaker) for speaker in range(4))
NAMES = {USER: "user", ASSISTANT: "assistant"}
ENDS = (NOBODY, ASSISTANT)

# A turn's code is its speaker plus its fault.
TRUNCATED, DUPLICATE, BLANK = 4, 8, 12
FAR = 1 << 30
_FLUSH_CHARS = 8 << 20


def may_follow(before: int, speaker: int) -> bool:
    return speaker == NEXT[before] or (speaker == SYSTEM and before == NOBODY)


def steps_from(node: int, codes: bytes) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next node) of all edits at a node, in the order of their letters."""
    done, last = divmod(node, 4)
    code = codes[done] if done < len(codes) else None
    if code is not None:
        yield DELETE, 3, node + 4
    yield INSERT, 2, 4 * done + NEXT[last]
    if code is not None and code < DUPLICATE:
        speaker, extra = code & 3, code >> 2
        if speaker != OTHER and may_follow(last, speaker):
            yield KEEP, extra, 4 * done + 4 + speaker
        yield REROLE, 2 + extra, 4 * done + 4 + NEXT[last]


def steps_to(node: int, codes: bytes) -> Iterator[tuple[int, int]]:
    """(cost, previous node) of all edits that lead to a node."""
    done, last = divmod(node, 4)
    for before in BEFORE[last]:
        yield 2, 4 * done + before
    if done:
        yield 3, node - 4
        code = codes[done - 1]
        if code < DUPLICATE:
            for before in BEFORE[last]:
                yield 2 + (code >> 2), 4 * done - 4 + before
            if last != NOBODY and code & 3 == last:
                for before in range(4):
                    if may_follow(before, last):
                        yield code >> 2, 4 * done - 4 + before


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The cost and the audit of the best repair of a conversation, given by its turns' codes."""
    size = 4 * (len(codes) + 1)
    forward, reverse = array("i", [FAR]) * size, array("i", [FAR]) * size
    best, meetings = FAR, []
    heaps: tuple[list, list] = ([(0, 0)], [(0, size - 4 + last) for last in ENDS])
    forward[0] = 0
    for _, node in heaps[1]:
        reverse[node] = 0
        if forward[node] == 0:
            best, meetings = 0, [node]
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        ahead = len(heaps[0]) <= len(heaps[1])
        heap, own, other = (heaps[0], forward, reverse) if ahead else (heaps[1], reverse, forward)
        cost, node = heappop(heap)
        if cost > own[node]:
            continue
        steps = ((c, to) for _, c, to in steps_from(node, codes)) if ahead else steps_to(node, codes)
        for more, to in steps:
            if cost + more < own[to]:
                own[to] = cost + more
                heappush(heap, (own[to], to))
                total = own[to] + other[to]
                if total < best:
                    best, meetings = total, [to]
                elif total == best:
                    meetings.append(to)

    # What is left to pay from every node before a meeting that lies on a cheapest path.
    left = {node: best - forward[node] for node in meetings if forward[node] + reverse[node] == best}
    open_nodes = list(left)
    while open_nodes:
        node = open_nodes.pop()
        for more, before in steps_to(node, codes):
            if before not in left and forward[before] + more == forward[node]:
                left[before] = best - forward[before]
                open_nodes.append(before)
    audit, node, to_pay = [], 0, best
    while node < size - 4 or to_pay:
        for edit, more, to in steps_from(node, codes):
            if more + left.get(to, reverse[to]) == to_pay:
                audit.append(edit)
                node, to_pay = to, to_pay - more
                break
    return best, "".join(audit)


def _codes(role: Column, text: Column, earlier: Column) -> Column:
    """The code of each turn; its first fault counts."""
    initial, said = F.substring(role, 1, 1), F.rtrim(text, F.lit(WHITE_SPACE))
    speaker = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    return speaker + (F.when(said == "", BLANK).when(earlier, DUPLICATE).when(~F.substring(said, -1, 1).isin(".", "!", "?"), TRUNCATED)
                      .otherwise(0))


def _twice_in_order(turns: DataFrame) -> DataFrame:
    """Every conversation's turns as codes alone, followed by the same turns with their texts.

    So a task can plan the repair of a conversation and then apply it while it holds only one batch of texts.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    same = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
            .withColumn("earlier", F.row_number().over(same) > 1)
            .withColumn("place", F.row_number().over(order))
            .select("conv_id", "turn", "place", _codes(F.col("role"), F.col("text"), F.col("earlier")).alias("code"), "role", "text",
                    F.explode(F.array(F.lit(False), F.lit(True))).alias("told"))
            .select("conv_id", "told", "place", "turn", "code", *(F.when(F.col("told"), F.col(c)).alias(c) for c in ("role", "text")))
            .sortWithinPartitions("conv_id", "told", "place"))


class Repair:
    """One conversation on its way through a task: first its codes are noted, then its texts are edited."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.codes = bytearray()
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.cost, self.audit, self.at, self.last = 0, None, 0, NOBODY

    def note(self, turn: int | None, code: int) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.audit[self.at:self.at + 1] == INSERT:
            self.at += 1
            self.last = NEXT[self.last]
            yield INSERT, NAMES[self.last], ""

    def edit(self, code: int, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of the repaired turns up to this one."""
        if self.audit is None:
            self.cost, self.audit = cheapest_edits(bytes(self.codes))
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == KEEP:
            self.last = code & 3
            yield edit, role, text
        elif edit == REROLE:
            self.last = NEXT[self.last]
            yield edit, NAMES[self.last], text

    def faults(self) -> dict[str, int]:
        kinds, speakers = [c & ~3 for c in self.codes], [c & 3 for c in self.codes]
        allowed = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
        return {"gaps": self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0, "blank": kinds.count(BLANK),
                "duplicate": kinds.count(DUPLICATE), "truncated": kinds.count(TRUNCATED),
                "illegal": sum(pair not in allowed for pair in zip(speakers, speakers[1:]))}


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Repair, list[tuple[str, str, str]], bool]]:
    """(conversation, its next repaired turns, whether it ends here)."""
    current = None
    for batch in batches:
        for conv_id, told, _, turn, code, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if not told:
                if current is None or current.audit is not None:
                    current = Repair(conv_id)
                    edited = 0
                current.note(turn, code)
            else:
                turns = list(current.edit(code, role, text))
                edited += 1
                ends = edited == len(current.codes)
                yield current, turns + list(current.inserted()) if ends else turns, ends


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, text_at: int) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows`` with a bounded number of rows and of characters in column ``text_at``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text_at])
        if len(held) == 10_000 or size > _FLUSH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, place (from 0), role, text, edit.

    ``turns`` has conv_id (a whole number), turn, role and text; other columns are ignored. Turns without a number come first, and
    turns of equal number in the order of role and text. Null roles and texts count as empty, and turns without a conv_id as one
    conversation. Edits are K (kept), R (given another role) and I (inserted). Conversations that nothing is left of have no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("edit", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place = 0
        for current, found, ends in _repairs(batches):
            for edit, role, text in found:
                yield current.conv_id, place, role, text, edit
                place += 1
            if ends:
                place = 0

    return _twice_in_order(turns).mapInArrow(lambda batches: _in_batches(rows(batches), schema, 3),
                                             "conv_id long, place long, role string, text string, edit string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation of ``turns``, and the cheapest repair. For null and odd rows see ``repaired_turns``.

    Returns conv_id; the number of turn numbers left out (gaps); of blank, duplicate and truncated turns, where the first fault of a turn
    counts; of illegal changes of speaker; the cost of the repair; its audit, one letter for each edit (K, R, D for deleted, I);
    and repaired_sha256, the hash of the repaired turns written as lines ``role:text``.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in names), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        digest, started = hashlib.sha256(), False
        for current, found, ends in _repairs(batches):
            for _, role, text in found:
                digest.update(f"{chr(10) if started else ''}{role}:{text}".encode())
                started = True
            if ends:
                yield current.conv_id, *current.faults().values(), current.cost, current.audit, digest.hexdigest()
                digest, started = hashlib.sha256(), False

    return _twice_in_order(turns).mapInArrow(
        lambda batches: _in_batches(rows(batches), schema, 7),
        f"conv_id long, {', '.join(f'{name} long' for name in names)}, audit string, repaired_sha256 string")
