"""Conversation repair against an exhaustive search and on odd rows."""

import itertools
import re

import pytest

from keepwell.llm import chat_repair as cr

SOUND = re.compile(r"(s?(ua)+)?\Z")


def every_repair(roles, faults, inserts):
    """(cost, edits) of every sequence of edits with up to ``inserts`` new messages that leads to a sound conversation."""
    found, todo = [], [(0, 0, "", "", 0)]
    while todo:
        i, cost, edits, out, new = todo.pop()
        if i == len(roles) and SOUND.match(out):
            found.append((cost, edits))
        if new < inserts:
            todo += [(i, cost + 3, edits + "I", out + r, new + 1) for r in "ua"]
        if i < len(roles):
            todo.append((i + 1, cost + 4, edits + "D", out, new))
            if faults[i] != cr.MUST_GO:
                more = 3 if faults[i] == cr.CUT else 0
                todo.append((i + 1, cost + more, edits + "K", out + roles[i], new))
                todo += [(i + 1, cost + more + 3, edits + "R", out + r, new) for r in "ua"]
    return found


@pytest.mark.parametrize("length", range(4))
def test_edits_equal_exhaustive_search(length):
    for roles in itertools.product("sua ", repeat=length):
        for faults in itertools.product("-tx", repeat=length):
            roles, faults = "".join(roles), "".join(faults)
            assert cr.cheapest_edits(roles, faults) == min(every_repair(roles, faults, 2 if length == 3 else 3)), (roles, faults)


def test_long_conversations_take_linear_work():
    cost, edits = cr.cheapest_edits("u" * 20000, cr.SOUND * 20000)  # every second message gets another role
    assert (cost, edits) == (30000, "KR" * 10000)


def test_faults_and_messages(spark):
    # made-up chats
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Well"), (1, 6, "user", " \n"),
            (2, None, "assistant", "One."), (2, None, None, "Two."), (2, None, "tool", None),
            (3, 1, "user", "Only."), (None, 1, "user", "a."), (None, 2, "assistant", "b.\t")]
    got = {r.conv_id: r for r in cr.repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    a, b, c, d = got[1], got[2], got[3], got[None]
    assert (a.gaps, a.blank, a.duplicate, a.truncated, a.illegal, a.cost, a.audit) == (2, 1, 1, 1, 1, 11, "KKDKD")
    assert [tuple(m) for m in a.messages] == [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Well")]
    assert (b.gaps, b.blank, b.duplicate, b.truncated, b.illegal) == (0, 1, 0, 0, 2)
    assert [tuple(m) for m in c.messages] == [("user", "Only."), ("assistant", "")] and (c.cost, c.audit) == (3, "KI")
    assert (d.cost, d.audit, d.illegal) == (0, "KK", 0)
    assert cr.repair_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
