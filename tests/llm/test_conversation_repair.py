import hashlib
import random
import re

import pytest

from tickerflow.llm import conversation_repair
from tickerflow.llm.conversation_repair import Conversation, repair_conversations, report_repairs

PATTERN = re.compile(r"(s?(ua)+)?\Z")


def cheapest(turns):
    """Every sequence of edits with its cost, tried one after the other."""
    found = []

    def go(i, roles, edits, cost):
        if cost > 4 * len(turns):
            return
        if i == len(turns) and PATTERN.match(roles):
            found.append((cost, edits, roles))
        if edits.count("I") <= len(turns) + 2:
            for role in "ua":
                go(i, roles + role, edits + "I", cost + 3)
        if i < len(turns):
            role, must_go, truncated = turns[i]
            go(i + 1, roles, edits + "D", cost + 4)
            if not must_go:
                go(i + 1, roles + role, edits + "K", cost + 3 * truncated)
                for new in "ua":
                    go(i + 1, roles + new, edits + "R", cost + 3 + 3 * truncated)

    go(0, "", "", 0)
    return min(found)


def edits(turns):
    """Initials of the repair of made-up turns: role, whether it must go, whether it breaks off."""
    conversation = Conversation(1)
    for i, (role, must_go, truncated) in enumerate(turns):
        conversation.add(i, role, "" if must_go else f"{i}" if truncated else f"{i}.", False)
    rows = list(conversation.repaired())
    return "".join({"relabel": "R"}.get(r[3], r[3][0].upper()) for r in rows), "".join(r[1][0] for r in rows if r[3] != "delete")


@pytest.mark.parametrize("seed", range(60))
def test_equals_trying_all_edits(seed, monkeypatch):
    monkeypatch.setattr(conversation_repair, "WAITING_TURNS", 2 + seed % 3)
    draw = random.Random(seed)
    turns = [(draw.choice("suuaax"), draw.random() < 0.15, draw.random() < 0.25) for _ in range(draw.randint(0, 4 + seed % 2))]
    cost, audit, roles = cheapest(turns)
    assert edits(turns) == (audit, roles)


def test_a_long_conversation_waits_in_blocks(monkeypatch):
    draw = random.Random(5)
    turns = [(draw.choice("sua"), draw.random() < 0.1, draw.random() < 0.1) for _ in range(3000)]
    at_once = edits(turns)
    monkeypatch.setattr(conversation_repair, "WAITING_TURNS", 7)
    assert edits(turns) == at_once


def test_repair_and_report(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "user", "Hi!", "x"), (1, 4, "assistant", "Hello", "x"),
            (2, None, None, None, "x"), (3, 1, "assistant", "What?", "x"), (3, 1, "assistant", "What?", "x"), (None, 0, "user", "Who?", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(5)
    got = {r.conv_id: r for r in report_repairs(turns).collect()}
    assert got[1][1:8] == (1, 0, 1, 1, 1, 7, "KKDK")
    assert got[1].repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Hi!\nassistant:Hello").hexdigest()
    assert got[2][1:8] == (0, 1, 0, 0, 0, 4, "D") and got[2].repaired_sha256 == hashlib.sha256().hexdigest()
    assert got[3][1:8] == (0, 0, 1, 0, 1, 7, "IKD")
    assert got[None].audit == "KI"
    repaired = repair_conversations(turns).filter("edit != 'delete' and conv_id = 1").orderBy("place").collect()
    assert [(r.turn, r.role, r.text, r.edit, r.fault) for r in repaired] == [
        (0, "system", "Be brief.", "keep", None), (1, "user", "Hi!", "keep", None), (4, "assistant", "Hello", "keep", "truncated")]
    assert report_repairs(turns.limit(0)).count() == 0 and repair_conversations(turns.limit(0)).count() == 0
