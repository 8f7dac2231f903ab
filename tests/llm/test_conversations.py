"""Repair of conversations against a plain table of least costs; all turns are made up for the tests."""

import hashlib
import random

import pytest

from tillflow.llm import conversations
from tillflow.llm.conversations import END, INSERTS, Conversations, cheapest, moves, together, ways


def plain(turns):
    """Least cost and edits, filled in from the last turn to the first."""
    later = {}
    for at in range(len(turns), -1, -1):
        here = {0: (0, ""), 3: (0, "")} if at == len(turns) else {}
        steps = [(later, move) for move in moves(turns[at])] if at < len(turns) else []
        for source, (letter, price, last, then) in steps + [(here, move) for move in INSERTS] * 4:
            if then in source:
                cost, edits = source[then]
                here[last] = min(here.get(last, (10**9, "")), (cost + price, letter + edits))
        later = here
    return later[0]


def test_searches_from_both_ends_find_the_least_edits():
    rng = random.Random(13)
    for _ in range(3000):
        turns = "".join(rng.choices("sua-SUA_x", weights=[2, 6, 6, 1, 1, 2, 2, 1, 2], k=rng.randint(0, 12)))
        want = plain(turns)
        assert cheapest(turns, 0, END) == want
        at = sorted({0, *rng.choices(range(len(turns) + 1), k=2), len(turns)})
        parts = [turns[a:b] for a, b in zip(at, at[1:])]
        if parts:
            assert together([ways(part, n == 0, n == len(parts) - 1) for n, part in enumerate(parts)]) == want


ROWS = [
    (1, 1, "user", "Hello.", 0), (1, 2, "assistant", "Hi!", 0), (1, 2, "assistant", "Hi!", 0), (1, 5, "user", "Bye", 0),
    (2, 1, "assistant", "Well.", 0), (2, None, "system", "Be kind.", 0), (2, 2, None, None, 0),
    (None, 1, "user", "Who?", 0), (None, 2, "assistant", "Me.", 0),
    (3, 1, "user", " \n", 0)]


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame(ROWS, "conv_id int, turn int, role string, text string, fault int")
    found = Conversations(turns)
    report = {row.conv_id: tuple(row)[1:] for row in found.report(spark.createDataFrame([(1,), (9,)], "conv_id int")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    # conv_id: gaps, blank, duplicate, truncated, illegal, cost, edits
    assert report == {
        1: (2, 0, 1, 1, 1, 8, "KKDD", digest("user:Hello.\nassistant:Hi!")),
        2: (0, 1, 0, 0, 2, 7, "KIKD", digest("system:Be kind.\nuser:\nassistant:Well.")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?\nassistant:Me."))}
    steps = [tuple(row)[1:] for row in found.repaired().where("conv_id = 2").orderBy("step").collect()]
    assert steps == [(0, "K", None, "system", "Be kind."), (1, "I", None, "user", ""), (2, "K", 1, "assistant", "Well."), (3, "D", 2, "", "")]


@pytest.mark.parametrize("bits", [2, 8])
def test_a_long_conversation_in_pieces(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", bits)
    rng = random.Random(14)
    rows = [(7, n, rng.choice(["user", "assistant", "tool"]), f"Turn {n}{rng.choice(['.', '.', ''])}") for n in range(3000)] + [(8, 0, "user", "x" * 100_000 + "?")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(6)
    code = {"user": "uU", "assistant": "aA", "tool": "-_"}
    want = plain("".join(code[role][not text.endswith(".")] for conv_id, _, role, text in rows if conv_id == 7))
    report = {row.conv_id: (row.cost, row.audit) for row in Conversations(turns).report().collect()}
    assert report == {7: want, 8: (3, "KI")}


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert Conversations(turns).report().collect() == Conversations(turns).repaired().collect() == []
