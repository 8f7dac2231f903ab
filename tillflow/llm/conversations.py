"""Repairing conversations so that user and assistant take turns.

A repaired conversation may begin with a system turn; then user and assistant
alternate, the assistant last. Turns are kept, given another role or deleted, and
empty ones inserted, at the least total cost. Every way to do that is a path
through a lattice of places between turns and roles spoken last. Two searches, one
from each end, meet in the middle; they go on until every meeting of equal
cost is known, and the least sequence of edits, by its letters, is taken.

Long conversations are cut into pieces of some hundred turns. Each piece is
solved for every role that may stand before and after it, so a conversation with a
large part of all turns is work for many tasks, and only the pieces' costs and
edits are put together in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.texts import settled

#: Who may speak next, by what came last: nothing, a system turn, a user turn, an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {"u": "user", "a": "assistant"}
#: What edits cost: another role, a deletion, an insertion; and a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: The end of a conversation, where nothing or an assistant turn came last.
END = -1
#: Turns are numbered in order; so many bits of the number are the place in a piece.
PIECE_BITS = 8
WHITE = " \t\n\x0b\x0c\r"


@lru_cache
def moves(turn: str) -> list[tuple[str, int, int, int]]:
    """Edits of one turn: letter, cost, and what came last before and after it.

    A turn is given by its role's first letter, - for an unknown role; a
    capital, or _, is truncated, and x has to go.
    """
    found = [("D", DELETE, last, last) for last in range(4)]
    if turn != "x":
        late = TRUNCATED if turn in "SUA_" else 0
        found += [("K", late, last, then) for last in range(4) for role, then in NEXT[last].items() if role == turn.lower()]
        found += [("R", REROLE + late, last, then) for last in range(4) for role, then in NEXT[last].items() if role in ROLES]
    return found


INSERTS = [("I", INSERT, last, then) for last in range(4) for role, then in NEXT[last].items() if role in ROLES]


@lru_cache(100_000)
def cheapest(turns: str, first: int, last: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way through a piece, the least by letters among equals; None if there is none.

    ``first`` and ``last`` say what came last before and at the end of the
    piece. Only the conversation's END may follow insertions; elsewhere they
    belong to the next piece.
    """
    goals = (0, 3) if last == END else (last,)
    best = [{(0, first): (0, "")}, {(len(turns), goal): (0, "") for goal in goals}]
    heaps = [[(0, 0, "", first)], [(0, -len(turns), "", goal) for goal in goals]]
    done: list[set] = [set(), set()]
    least = 0 if best[0].keys() & best[1].keys() else inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        # Keeping a turn costs nothing, so among equal costs the place nearest to the search's start comes first.
        cost, place, edits, state = heappop(heaps[side])
        place = abs(place)
        if (place, state) in done[side]:
            continue
        done[side].add((place, state))
        own = place - side  # the turn that this side's search comes to next
        steps = [(1, move) for move in moves(turns[own])] if 0 <= own < len(turns) else []
        if place < len(turns) or last == END:
            steps += [(0, move) for move in INSERTS]
        for step, (letter, price, *ends) in steps:
            if ends[side] != state:
                continue
            node = place + (-step if side else step), ends[1 - side]
            found = cost + price, letter + edits if side else edits + letter
            if found < best[side].get(node, (inf, "")):
                best[side][node] = found
                heappush(heaps[side], (found[0], -node[0] if side else node[0], found[1], node[1]))
                if node in best[1 - side]:
                    least = min(least, found[0] + best[1 - side][node][0])
    if least == inf:
        return None
    crossings = [(best[0][node], best[1][node]) for node in best[0].keys() & best[1].keys()]
    return least, min(before + after for (cost, before), (rest, after) in crossings if cost + rest == least)


Ways = dict[tuple[int, int], tuple[int, str]]


def ways(turns: str, begins: bool, ends: bool) -> Ways:
    """The cheapest way through a piece for whatever comes before and after it."""
    found = {(first, last): cheapest(turns, first, last) for first in ((0,) if begins else range(4)) for last in ((END,) if ends else range(4))}
    return {between: way for between, way in found.items() if way}


def together(pieces: list[Ways]) -> tuple[int, str]:
    """Cost and edits of a whole conversation from the ways through its pieces."""
    rest = [{END: 0}]  # least cost from the end of each piece on, by what came last
    for piece in reversed(pieces):
        costs: dict[int, int] = {}
        for (first, last), (cost, _) in piece.items():
            if last in rest[-1]:
                costs[first] = min(costs.get(first, cost + rest[-1][last]), cost + rest[-1][last])
        rest.append(costs)
    state, edits = 0, []
    for piece, here, later in zip(pieces, rest[:0:-1], rest[-2::-1]):
        own, state = min((way, last) for (first, last), (cost, way) in piece.items() if first == state and last in later and cost + later[last] == here[state])
        edits.append(own)
    return rest[-1][0], "".join(edits)


def _blank(text: Column) -> Column:
    return F.rtrim(text, F.lit(WHITE)) == ""


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[(*between, *way) for between, way in ways(*row).items()] for row in zip(*(batch[name].to_pylist() for name in ("turns", "begins", "ends")))]
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        rows = [[dict(zip(("first", "last", "cost", "edits"), way)) for way in row] for row in found]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["piece"], batch["roles"], pa.array(rows, kind)], ["conv_id", "piece", "roles", "ways"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _together(conv_id: pa.DataType):
    """One row per conversation from its pieces, which come in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, pieces in groupby(_rows(batches), key=lambda row: row["conv_id"]):
            roles, found = [], []
            for piece in pieces:
                roles.append(piece["roles"])
                found.append({(way["first"], way["last"]): (way["cost"], way["edits"]) for way in piece["ways"]})
            spoken = "".join(roles)
            illegal = len(spoken) - 1 - sum(spoken[i:i + 2] in ("su", "ua", "au") for i in range(len(spoken) - 1))
            cost, audit = together(found)
            yield pa.RecordBatch.from_arrays([pa.array([key], conv_id), pa.array([illegal]), pa.array([cost]), pa.array([audit])], ["conv_id", "illegal", "cost", "audit"])
    return run


class Conversations:
    """A table of turns and its repair.

    Turns stand in order of ``turn``, null first; those of one turn by role and
    text. Null roles and texts count as empty. A turn's first fault counts: it
    is blank, a duplicate of an earlier one's role and text, or truncated, which
    means that it doesn't end in . ! or ?. Blank turns and duplicates are always
    deleted. Repeated rows are duplicates; other columns play no part.
    """

    #: What sorts the turns of a conversation; of long texts the start and a digest do.
    ORDER = (F.asc_nulls_first, "turn"), (F.asc, "role"), (F.asc, "lead"), (F.asc, "digest")

    def __init__(self, turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> None:
        value = lambda name: F.coalesce(F.col(name), F.lit(""))
        self.turns = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), value(role).alias("role"), value(text).alias("text")).withColumns(
            {"lead": F.left("text", F.lit(64)), "digest": F.md5("text")})
        self.order = [kind(name) for kind, name in self.ORDER]
        ends = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
        initial = F.left("role", F.lit(1))
        light = self.turns.select("conv_id", "turn", "role", "lead", "digest", _blank(F.col("text")).alias("blank"), (~ends.isin(".", "!", "?")).alias("open"),
                                  F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"))
        placed = settled(light.repartitionByRange("conv_id", *self.order).sortWithinPartitions("conv_id", *self.order)
                         .select("conv_id", "turn", "role", "digest", "blank", "open", "initial", F.monotonically_increasing_id().alias("at")))
        first = placed.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
        fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("open"), "truncated")
        self.faults = settled(placed.join(first, "at", "left").select("conv_id", "turn", "at", "initial", fault.alias("fault")))

    def audits(self) -> DataFrame:
        """Illegal neighbours, cost and edits (K keep, R other role, D delete, I insert) of each conversation."""
        coded = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNull(), F.col("initial"))
                 .otherwise(F.translate("initial", "sua-", "SUA_")))
        letters = lambda name: F.array_join(F.transform("all", lambda turn: turn[name]), "")
        pieces = (self.faults.groupBy("conv_id", F.shiftright("at", PIECE_BITS).alias("piece"))
                  .agg(F.array_sort(F.collect_list(F.struct("at", "initial", coded.alias("turn")))).alias("all"))
                  .select("conv_id", "piece", letters("initial").alias("roles"), letters("turn").alias("turns")))
        edges = self.faults.groupBy("conv_id").agg(*(F.shiftright(end("at"), PIECE_BITS).alias(name) for end, name in ((F.min, "low"), (F.max, "high"))))
        marked = (pieces.join(edges.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")))
                  .withColumns({"begins": F.col("piece") == F.col("low"), "ends": F.col("piece") == F.col("high")}))
        kind = dict(self.turns.dtypes)["conv_id"]
        solved = marked.select("conv_id", "piece", "roles", "turns", "begins", "ends").mapInArrow(
            _ways, f"conv_id {kind}, piece long, roles string, ways array<struct<first:int,last:int,cost:long,edits:string>>")
        arrow = self.turns.select("conv_id").limit(0).toArrow().schema.field(0).type
        return solved.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
            _together(arrow), f"conv_id {kind}, illegal long, cost long, audit string")

    def _with_edits(self, audits: DataFrame) -> DataFrame:
        """Every turn in order, its conversation's edits before the first."""
        empty = {name: F.lit(None).cast(kind) for name, kind in self.turns.dtypes}
        heads = audits.select("conv_id", *(column.alias(name) for name, column in (empty | {"text": F.col("audit")}).items() if name != "conv_id"), F.lit(0).alias("kind"))
        both = heads.unionByName(self.turns.withColumn("kind", F.lit(1)))
        return both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *self.order).select("conv_id", "turn", "role", "text")

    def repaired(self) -> DataFrame:
        """Every edit in order: ``conv_id``, ``step``, ``edit``, and the ``turn``, ``role`` and ``text`` it leaves, or deletes."""
        found = self._with_edits(self.audits())
        schema = found.limit(0).toArrow().schema

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for key, rows in groupby(_rows(batches), key=lambda row: row["conv_id"]):
                edits = enumerate(edited(rows))
                while some := [(key, step, *edit) for _, (step, edit) in zip(range(1000), edits)]:
                    types = schema.field(0).type, pa.int64(), pa.string(), schema.field(1).type, pa.string(), pa.string()
                    yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), types)], ["conv_id", "step", "edit", "turn", "role", "text"])
        kinds = dict(self.turns.dtypes)
        return found.mapInArrow(run, f"conv_id {kinds['conv_id']}, step long, edit string, turn {kinds['turn']}, role string, text string")

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """One row per conversation: its faults, what the repair costs, its edits and a digest of the repaired turns.

        ``gaps`` counts the numbers missing between the first and the last
        turn, ``illegal`` the neighbours who may not follow each other. The
        digest is of the turns as role:text, one a line. Conversations listed
        in ``conversations`` that have no turns get zeros and no edits.
        """
        audits = settled(self.audits())
        found = self._with_edits(audits)
        schema = found.limit(0).toArrow().schema

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for key, rows in groupby(_rows(batches), key=lambda row: row["conv_id"]):
                digest, mark = hashlib.sha256(), b""
                for edit, _, role, text in edited(rows):
                    if edit != "D":
                        digest.update(mark + f"{role}:{text}".encode())
                        mark = b"\n"
                yield pa.RecordBatch.from_arrays([pa.array([key], schema.field(0).type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])
        digests = found.mapInArrow(run, f"conv_id {dict(self.turns.dtypes)['conv_id']}, repaired_sha256 string")
        numbers = self.faults.groupBy("conv_id", "turn").agg(*(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))
        counts = numbers.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
                                                *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")))
        ids = self.turns.select("conv_id")
        every = (ids if conversations is None else ids.union(conversations.select("conv_id"))).distinct()
        for part in (counts, audits, digests):
            part = part.withColumnRenamed("conv_id", "_id")
            every = every.join(part, every["conv_id"].eqNullSafe(part["_id"]), "left").drop("_id")
        number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
        return every.select("conv_id", *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), F.coalesce("audit", F.lit("")).alias("audit"),
                            F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def edited(rows: Iterator[dict]) -> Iterator[tuple[str, int | None, str, str]]:
    """Edit, turn, role and text of each step of a conversation, whose first row holds the edits."""
    letters, last = iter(next(rows)["text"]), 0

    def inserted() -> Iterator[tuple[str, None, str, str]]:
        nonlocal last, letter
        while letter == "I":
            role, last = next((role, then) for role, then in NEXT[last].items() if role in ROLES)
            yield "I", None, ROLES[role], ""
            letter = next(letters, "")

    letter = next(letters, "")
    for row in rows:
        yield from inserted()
        role = row["role"]
        if letter == "K":
            last = NEXT[last][role[0]]
        elif letter == "R":
            first, last = next((first, then) for first, then in NEXT[last].items() if first in ROLES)
            role = ROLES[first]
        yield letter, row["turn"], role, row["text"]
        letter = next(letters, "")
    yield from inserted()
