"""Repairs the turns of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Turns can be kept, given another role, deleted or
inserted.  Finding the cheapest repair is a search for a lightest derivation: the item
"the first i turns are repaired and end in this role" follows from such an item for
i - 1 turns and an edit of turn i.  An agenda takes up the item of least cost first,
so every item is final when it is taken up (Knuth's generalisation of Dijkstra's search).

A conversation of any length is cut into blocks of bounded size.  Each block is solved
for every role that may come before it, and the blocks are then joined by the same rule.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import packed, stored

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}  # keep, give another role, delete, insert
TRUNCATED = 3  # more for a turn that stays although its text breaks off
BLOCK = 1024

# What a repaired part ends in, and what may follow: a user's turn, but after it an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, SYSTEM, USER, ASSISTANT)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # insertions that complete a conversation
WHITE_SPACE = " \t\n\v\f\r"


def edits(end: int, code: str) -> Iterator[tuple[int, str, int]]:
    """Cost, letters and new end of every sensible edit of a turn that comes after ``end``.

    ``code`` is the initial of the turn's role (x for others), in upper case if its text
    breaks off, or d if the turn has to go.  A missing turn is inserted just before one
    that stays.
    """
    yield COSTS["D"], "D", end
    if code == "d":
        return
    broken = TRUNCATED if code.isupper() else 0
    role = INITIALS.get(code.lower())
    for inserted in ("", "I"):
        cost = len(inserted) * COSTS["I"] + broken
        if role == NEXT[end] or role == SYSTEM and end == START:
            yield cost, inserted + "K", role
        yield cost + COSTS["R"], inserted + "R", NEXT[end]
        end = NEXT[end]


@lru_cache(4096)
def lightest(codes: str, start: int) -> dict[int, tuple[int, str]]:
    """Least cost and edits that repair the turns ``codes`` after ``start``, for every end.

    Of equally cheap repairs the one whose letters sort first wins.  Letters only grow
    at their end and costs never fall, so an item taken from the agenda is final.
    """
    agenda = [(0, "", 0, start)]
    final = set()
    ends = {}
    while agenda:
        cost, letters, turn, end = heapq.heappop(agenda)
        if (turn, end) in final:
            continue
        final.add((turn, end))
        if turn == len(codes):
            ends[end] = cost, letters
            continue
        for more, letter, after in edits(end, codes[turn]):
            if (turn + 1, after) not in final:
                heapq.heappush(agenda, (cost + more, letters + letter, turn + 1, after))
    return ends


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, for each start and end: least cost, and the place of its letters among those of its start; -1 for none."""
    for batch in batches:
        costs, places = [], []
        for codes in batch.column("codes").to_pylist():
            table = {start: lightest(codes, start) for start in ENDS}
            order = {start: sorted(ends, key=lambda end: ends[end][1]) for start, ends in table.items()}
            costs.append([table[start][end][0] if end in table[start] else -1 for start in ENDS for end in ENDS])
            places.append([order[start].index(end) if end in table[start] else -1 for start in ENDS for end in ENDS])
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), batch.column("first"), pa.array(costs, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))],
                                         ["conversation", "first", "costs", "places"])


def _chosen_ends(blocks: list[tuple[list[int], list[int]]]) -> Iterator[tuple[int, int]]:
    """Start and end of each block, last block first, in the cheapest repair of the whole conversation.

    Edits up to a border are compared by their order among those that reach it: two of
    them never begin alike to the end of one, since both cover the same turns.
    """
    reached = {START: (0, 0)}  # end: cost, place in the order of letters
    back: list[dict[int, int]] = []
    for costs, places in blocks:
        best = {}
        for start, (cost, place) in reached.items():
            for end in ENDS:
                if costs[4 * start + end] >= 0:
                    found = cost + costs[4 * start + end], place, places[4 * start + end], start
                    best[end] = min(best.get(end, found), found)
        order = sorted(best, key=lambda end: best[end][1:3])
        reached = {end: (best[end][0], order.index(end)) for end in best}
        back.append({end: best[end][3] for end in best})
    end = min(reached, key=lambda e: (reached[e][0] + len(CLOSING[e]) * COSTS["I"], reached[e][1]))
    for starts in reversed(back):
        yield starts[end], end
        end = starts[end]


def _join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``first``, ``start``, ``end``, ``closes`` of all blocks; they come sorted by conversation and place."""
    def settled(firsts, blocks):
        for first, (start, end), closes in zip(reversed(firsts), _chosen_ends(blocks), [True] + [False] * len(firsts)):
            yield first, start, end, closes

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.bool_()))], ["first", "start", "end", "closes"])

    conversation, firsts, blocks, rows = None, [], [], []
    for batch in batches:
        for key, first, costs, places in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if firsts and key != conversation:
                rows += settled(firsts, blocks)
                firsts, blocks = [], []
            conversation = key
            firsts.append(first)
            blocks.append((costs, places))
        if len(rows) > 10_000:
            yield batch_of(rows)
            rows = []
    if firsts:
        rows += settled(firsts, blocks)
    if rows:
        yield batch_of(rows)


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every edit of every block: the turn's number, its place in the repaired conversation, letter and new role."""
    for batch in batches:
        out = []
        for key, first, codes, start, end, closes in zip(*(batch.column(i).to_pylist() for i in range(6))):
            number, role = first, start
            letters = lightest(codes, start)[end][1]
            for i, letter in enumerate(letters + (CLOSING[end] if closes else "")):
                if letter in "IR":
                    role = NEXT[role]
                elif letter == "K":
                    role = INITIALS[codes[number - first].lower()]
                after = max(0, i - len(letters) + 1)  # 1 and 2 for insertions at the end
                place = 4 * number if letter == "I" and not after else 4 * (number - (after > 0)) + 1 + after
                out.append((key, number if letter != "I" else None, place, letter, ROLES[role] if letter in "IR" else None))
                number += letter != "I"
        types = (batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)], ["conversation", "number", "place", "edit", "new_role"])


def _numbered(turns: DataFrame) -> DataFrame:
    """Rows with ``number``, growing by conversation and turn, and by 1 within a block.

    Sorted by ranges, so a long conversation is shared among tasks; even equal rows
    are, by the order in which they were read.
    """
    work = packed(turns, conversation=F.col("conv_id"), turn=F.col("turn"), role=F.col("role"), text=F.col("text"), read=F.monotonically_increasing_id())
    order = ["conversation", "turn", "role", "text", "read"]
    return stored(work.repartitionByRange(*order).sortWithinPartitions(*order).drop("read").withColumn("number", F.monotonically_increasing_id()), "turns")


def _with_faults(rows: DataFrame) -> DataFrame:
    """``conversation``, ``number``, ``fault`` and ``code`` of each row."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    visible = F.rtrim(text, F.lit(WHITE_SPACE))
    thin = rows.select("conversation", "number", (visible == "").alias("blank"), (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("broken"),
                       F.substring(role, 1, 1).alias("initial"), F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("said"))
    # Turns are matched by their number, which is unique, not by what they say, which may be very common.
    again = thin.where("not blank").groupBy("conversation", "said").agg(F.min("number").alias("number")).select("number", F.lit(True).alias("earliest"))
    fault = F.when(F.col("blank"), "blank").when(F.col("earliest").isNull(), "duplicate").when(F.col("broken"), "truncated")
    initial = F.when(F.col("initial").isin(*INITIALS), F.col("initial")).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    return thin.join(again, "number", "left").withColumn("fault", fault).select("conversation", "number", "fault", code.alias("code"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair, in one row: all turns, deleted ones too, and the inserted ones.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation's rows are
    taken by turn, nulls first, then by role and text.  The first that applies is a row's
    ``fault``: ``blank`` (no visible character), ``duplicate`` (role and text came earlier),
    or ``truncated`` (the last visible character isn't one of .!?).  The first two must go.

    Returned are the columns of ``turns``, ``role`` being the repaired one and inserted
    turns having an empty text and nulls elsewhere, with ``fault``, ``old_role``, ``edit``
    (K, R, D or I) and ``place``, by which a conversation's rows are in order.  They replace
    columns of their name.  Null roles and texts count as empty; rows without
    ``conv_id`` are one conversation.
    """
    rows = _numbered(turns)
    faults = stored(_with_faults(rows), "faults")
    blocks = faults.groupBy("conversation", F.floor(F.col("number") / BLOCK).alias("block")).agg(
        F.min("number").alias("first"), F.array_sort(F.collect_list(F.struct("number", "code"))).alias("codes"))  # BLOCK rows at most
    blocks = stored(blocks.select("conversation", "first", F.array_join("codes.code", "").alias("codes")), "blocks")
    kind = blocks.schema["conversation"].dataType.simpleString()
    solved = blocks.mapInArrow(_solve, f"conversation {kind}, first long, costs array<long>, places array<long>")
    joined = solved.repartition("conversation").sortWithinPartitions("conversation", "first").mapInArrow(_join, "first long, start int, end int, closes boolean")
    done = stored(blocks.join(joined, "first").select("conversation", "first", "codes", "start", "end", "closes").mapInArrow(
        _apply, f"conversation {kind}, number long, place long, edit string, new_role string"), "edits")

    new = ("fault", "old_role", "edit", "place")
    kept = [c for c in turns.columns if c.lower() not in new]
    stay = done.where("edit <> 'I'").join(rows.select("number", "row", "role"), "number").join(faults.select("number", "fault"), "number")
    changed = {"role": F.coalesce("new_role", "role")}
    stay = stay.select(*[changed.get(c.lower(), F.col("row")[c]).alias(c) for c in kept], "fault", F.col("role").alias("old_role"), "edit", "place")
    known = {"conv_id": F.col("conversation"), "role": F.col("new_role"), "text": F.lit("")}
    inserted = done.where("edit = 'I'").select(*[known.get(c.lower(), F.lit(None)).cast(turns.schema[c].dataType).alias(c) for c in kept],
                                               F.lit(None).cast("string").alias("fault"), F.lit(None).cast("string").alias("old_role"), "edit", "place")
    return stay.unionByName(inserted)


class _Summary:
    """What is known of one conversation after some of its rows."""

    def __init__(self, key):
        self.key, self.turns, self.distinct, self.initial = key, None, 0, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.letters, self.text, self.empty = bytearray(), hashlib.sha256(), True

    def add(self, turn, old_role, role, text, fault, edit):
        if edit != "I":
            if turn is not None and (self.turns is None or turn != self.turns[1]):
                self.turns = (turn if self.turns is None else self.turns[0], turn)
                self.distinct += 1
            if fault:
                self.faults[fault] += 1
            initial = (old_role or "")[:1]
            if self.initial is not None:
                self.illegal += self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
        self.letters += edit.encode()
        self.cost += COSTS[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{role or ''}:{text or ''}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self):
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return self.key, gaps, *self.faults.values(), self.illegal, self.cost, self.letters.decode(), self.text.hexdigest()


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    current, rows, kind = None, [], None

    def batch_of():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [kind] + [pa.int64()] * 6 + [pa.string()] * 2)], names)

    for batch in batches:
        kind = batch.schema.field(0).type
        for key, *values in zip(*(batch.column(i).to_pylist() for i in range(7))):
            if current is None or key != current.key:
                if current:
                    rows.append(current.row())
                current = _Summary(key)
            current.add(*values)
        if len(rows) > 10_000:
            yield batch_of()
            rows = []
    if current:
        rows.append(current.row())
        yield batch_of()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair_conversations`` returned.

    ``gaps``: turn numbers missing between the first and the last; rows ``blank``,
    ``duplicate`` and ``truncated``; ``illegal``: neighbouring old roles other than system
    and user, user and assistant, or assistant and user; ``cost``; ``audit``: the edits'
    letters; and a checksum of the repaired turns as lines "role:text".  A checksum can
    only be computed in order, so one task reads a conversation, a batch at a time.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", F.col("turn").cast("long"), "old_role", "role", "text", "fault", "edit", "place"]
    in_order = repaired.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    return in_order.mapInArrow(_summaries, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                           "audit string, repaired_sha256 string")
