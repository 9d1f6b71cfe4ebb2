"""Repair damaged conversations with the cheapest edits that restore the order of turns.

A conversation is sound when it is empty or an optional system message is followed by
pairs of a user and an assistant message.  Messages can be kept, given another role or
deleted, and empty ones inserted; every edit has a price.  All ways through a
conversation form a lattice: its nodes are (messages done, last role), its arcs edits.

The cheapest way is found by the auction algorithm for shortest paths.  Every node has a
price, which never exceeds the cost of any arc out of it plus the price at the arc's end.
A path from a node is extended along an arc that meets this bound exactly; where none
does, the price of its last node rises to the bound and the path is cut back by that node.
Nodes are served from the end of the conversation to its start, and a path may stop at a
node served before, so the work grows with the length of the conversation.  In the end
prices are the costs to the end, and an arc lies on a cheapest way if it meets the bound:
taking the first such edit in alphabetical order, again and again, settles ties.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SYSTEM, USER, ASSISTANT = "system", "user", "assistant"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
#: Faults as the lattice sees them: a message that must go, one that ends too early, none.
MUST_GO, CUT, SOUND = "x", "t", "-"
BLANKS = " \t\n\x0b\x0c\r"

# Nodes of one step: nothing written yet, or the role written last.
_START, _S, _U, _A = range(4)
_NEXT = {_START: (_U, USER), _S: (_U, USER), _U: (_A, ASSISTANT), _A: (_U, USER)}  # roles that a new or changed message can get
_KEPT = {("s", _START): _S, ("u", _START): _U, ("u", _S): _U, ("a", _U): _A, ("u", _A): _U}


def _arcs(roles: str, faults: str, node: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next node) of every edit possible at a node, in alphabetical order; the node after the last is the end."""
    done, last = divmod(node, 4)
    to, _ = _NEXT[last]
    if done == len(roles):
        end = [("", 0, 4 * done + 4)] if last in (_START, _A) else []
        return [*end, (INSERT, COST[INSERT], 4 * done + to)]
    arcs = [(DELETE, COST[DELETE], node + 4), (INSERT, COST[INSERT], 4 * done + to)]
    if faults[done] != MUST_GO:
        more = TRUNCATED_COST if faults[done] == CUT else 0
        kept = _KEPT.get((roles[done], last))
        if kept is not None:
            arcs.append((KEEP, COST[KEEP] + more, 4 * done + 4 + kept))
        arcs.append((REROLE, COST[REROLE] + more, 4 * done + 4 + to))
    return arcs


def auction_prices(roles: str, faults: str) -> list[int]:
    """Cost from every node of the lattice to its end."""
    end = 4 * len(roles) + 4
    price, served = [0] * (end + 1), bytearray(end + 1)
    served[end] = 1
    for first in range(end - 4, -1, -4):
        # every way from here passes one of the next step's nodes, so the least of their prices is a bound to start from
        price[first:first + 4] = [min(price[first + 4:first + 8])] * 4
        for origin in range(first, first + 4):
            path = [origin]
            while not served[path[-1]]:
                node = path[-1]
                bound, ahead = min((cost + price[to], to) for _, cost, to in _arcs(roles, faults, node))
                if price[node] < bound:
                    price[node] = bound
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(ahead)
            for node in path:
                served[node] = 1
    return price


@lru_cache(maxsize=1 << 14)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost of a repair and its edits in order, the first in alphabetical order of all cheapest ones.

    ``roles`` has the first letter of each message's role, ``faults`` one of ``MUST_GO``, ``CUT`` and ``SOUND``.
    """
    price, node, edits = auction_prices(roles, faults), 0, []
    while node < 4 * len(roles) + 4:
        edit, node = next((edit, to) for edit, cost, to in _arcs(roles, faults, node) if price[node] == cost + price[to])
        edits.append(edit)
    return price[0], "".join(edits)


def _steps(roles: str, edits: str) -> list[dict]:
    """The repaired messages: which one each comes from (null for a new one) and its new role (null for its own)."""
    done, last, out = 0, _START, []
    for edit in edits:
        if edit == KEEP:
            last, role = _KEPT[roles[done], last], None
        elif edit != DELETE:
            last, role = _NEXT[last]
        if edit != DELETE:
            out.append({"message": None if edit == INSERT else done, "role": role})
        done += edit != INSERT
    return out


_PLAN = pa.struct([("cost", pa.int64()), ("audit", pa.string()),
                   ("steps", pa.list_(pa.struct([("message", pa.int32()), ("role", pa.string())])))])


def _plans(roles: pa.Array, faults: pa.Array) -> pa.Array:
    plans = []
    for r, f in zip(roles.to_pylist(), faults.to_pylist()):
        cost, audit = cheapest_edits(r, f)
        plans.append({"cost": cost, "audit": audit, "steps": _steps(r, audit)})
    return pa.array(plans, _PLAN)


def repair_plan(roles: Column, faults: Column) -> Column:
    """Cost, edits and resulting messages of conversations given by the letters of their roles and faults."""
    kind = "struct<cost bigint, audit string, steps array<struct<message int, role string>>>"
    return F.arrow_udf(_plans, kind)(roles, faults)


def with_faults(rows: DataFrame) -> DataFrame:
    """``rows`` (``conv_id``, ``turn``, ``role``, ``text``) with the first fault of each: blank, duplicate, truncated or null.

    A duplicate repeats role and text of an earlier row of its conversation, a truncated
    text doesn't end in a full stop, exclamation or question mark.  Null texts and roles are
    empty.
    """
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    solid = F.rtrim(F.col("text"), F.lit(BLANKS))
    seen = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    return rows.withColumn("fault", F.when(solid == "", "blank").when(seen, "duplicate")
                           .when(~F.substring(solid, -1, 1).isin(".", "!", "?"), "truncated"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation with its faults and its repaired messages.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; messages stand in order of
    ``turn``, nulls first, then of role and text.  Columns: ``gaps`` (turn numbers missing
    between the first and the last), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours in an order that no sound conversation has), ``cost``, ``audit`` (one letter per edit)
    and ``messages``.  A conversation is held as one row while it is repaired; its texts never
    leave the JVM.
    """
    # of equal rows with one turn, the one that isn't a duplicate comes first
    one = F.struct("turn", "role", "text", (F.col("fault").eqNullSafe("duplicate")).alias("again"), "fault")
    count = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
    gaps = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    held = with_faults(rows).groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("old"),
                                                    F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *count.values())
    letters = F.transform("old", lambda m: F.rpad(F.substring(m["role"], 1, 1), 1, " "))
    faults = F.transform("old", lambda m: F.when(m["fault"].isin("blank", "duplicate"), MUST_GO)
                         .when(m["fault"] == "truncated", CUT).otherwise(SOUND))
    held = held.withColumn("letters", letters).withColumn("plan", repair_plan(F.array_join("letters", ""), F.array_join(faults, "")))
    pairs = F.zip_with(F.slice("letters", 1, F.size("letters") - 1), F.slice("letters", 2, F.size("letters")), lambda a, b: F.concat(a, b))
    return held.select("conv_id", "gaps", *count, F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
                       "plan.cost", "plan.audit", F.transform("plan.steps", _message).alias("messages"))


def _message(step: Column) -> Column:
    old = F.get("old", step["message"])
    return F.struct(F.coalesce(step["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))
