"""Repairing the structure of conversations: the cheapest edits that make the turns alternate.

A well-formed conversation is an optional system turn followed by user and
assistant turns in pairs, or nothing.  Turns can be kept, given another role,
deleted or inserted, each at a cost; turns that are blank or repeat an earlier
one must go.  Iterative-deepening A* finds the cheapest list of edits: a
depth-first search tries the edits in alphabetical order under a cost bound
that rises until a path is accepted, and remembers the states that failed.

Only one character a turn takes part in the search, so the texts of a long
conversation never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from verlake.llm.batches import map_batches, saved

#: Costs of the edits, and of a kept turn whose text is cut off.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: How far a conversation has got: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that has to come next, and where it leads.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
#: Longer conversations are searched in blocks of so many turns.
BLOCK = 32
SPACE = r"\x20\x09-\x0D"


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, state: int, goal: int | None) -> tuple[int, str, int] | None:
    """Cost and initials of the cheapest edits from ``state`` to ``goal``, and the state reached; ties go to the first in ASCII order.

    ``turns`` has a character per turn: the role's initial, in upper case if
    the text is cut off, or ``-`` for a turn that must go.  Without a goal the
    conversation has to end well, and turns may also be inserted at its end.
    """
    if goal is not None and goal == state < USER:
        return DELETE * len(turns), "D" * len(turns), state  # nothing may be added, so all turns go
    if goal == SYSTEM and "s" not in turns.lower():
        return None
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn == "-" else TRUNCATED if turn.isupper() else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def edits(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        role, after = NEXT[state]
        if at < len(turns):
            yield "D", DELETE, at + 1, state
        if at < len(turns) or goal is None:
            yield "I", INSERT, at, after
        if at < len(turns) and turns[at] != "-":
            extra = TRUNCATED if turns[at].isupper() else 0
            own = turns[at].lower()
            if own == role:
                yield "K", extra, at + 1, after
            elif own == "s" and state == START:
                yield "K", extra, at + 1, SYSTEM
            yield "R", REROLE + extra, at + 1, after

    def visit(at: int, state: int, left: int) -> tuple[str, int] | None:
        if at == len(turns) and (state == goal or goal is None and state in (START, ASSISTANT)):
            return "", state
        if failed.get((at, state), -1) >= left:
            return None
        for edit, cost, to, after in edits(at, state):
            if cost + least[to] <= left and (rest := visit(to, after, left - cost)):
                return edit + rest[0], rest[1]
        failed[at, state] = left
        return None

    # Deleting every turn and inserting a pair reaches any goal that can be reached.
    for bound in range(least[0], DELETE * len(turns) + 2 * INSERT + 1):
        if found := visit(0, state, bound):
            return bound, *found
    return None


def repair(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a whole conversation, in the notation of :func:`cheapest_edits`.

    The best way from each state at a block's border to the end is settled
    from the last block backwards, so the work grows with the length.
    """
    blocks = [turns[k : k + BLOCK] for k in range(0, len(turns), BLOCK)] or [""]
    ways: list[dict[int, tuple[int, str, int]]] = []
    for k in range(len(blocks) - 1, -1, -1):
        best = {}
        for state in range(4) if k else (START,):
            if not ways:
                found = [cheapest_edits(blocks[k], state, None)]
            else:
                found = [(x[0] + ways[-1][goal][0], *x[1:]) for goal in ways[-1] if goal >= state or state == ASSISTANT and goal == USER if (x := cheapest_edits(blocks[k], state, goal))]
            best[state] = min(found)
        ways.append(best)
    state, path = START, []
    for best in reversed(ways):
        _, edits, state = best[state]
        path.append(edits)
    return ways[-1][START][0], "".join(path)


def steps(turns: str, path: str) -> Iterator[tuple[str, str]]:
    """For each turn the initials of the edits that leave a turn in its place, and the initial of the role of each."""
    state, edits, roles, at = START, "", "", 0
    for k, edit in enumerate(path):
        if edit != "D":
            role, state = ("s", SYSTEM) if edit == "K" and turns[at].lower() == "s" else NEXT[state]
            edits, roles = edits + edit, roles + role
        at += edit != "I"
        # Inserts after the last turn go with it.
        if edit != "I" and at < len(turns) or k == len(path) - 1:
            yield edits, roles
            edits, roles = "", ""


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, pa.Table]]:
    """Key and rows of each run of rows with one ``conv``."""
    key, parts = None, []
    for batch in batches:
        keys = batch.column("conv").to_pylist()
        for a, b in pairwise([0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]):
            if b > a:
                if parts and keys[a] != key:
                    yield key, pa.Table.from_batches(parts)
                    parts = []
                key = keys[a]
                parts.append(batch.slice(a, b - a))
    if parts:
        yield key, pa.Table.from_batches(parts)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """For each conversation a row with its summary, then one for each turn."""
    for conv, rows in conversations(batches):
        code, turn = rows["code"].to_numpy(), rows["turn"].drop_null().to_numpy()
        role, fault = code // 4, code % 4
        initials = ROLES[role].tobytes().decode()
        turns = np.where(fault > 1, ord("-"), np.where(fault == 1, ROLES[role] - 32, ROLES[role])).astype(np.uint8).tobytes().decode()
        cost, audit = repair(turns)
        known = int(np.count_nonzero(np.diff(turn))) + 1
        gaps = int(turn[-1]) - int(turn[0]) + 1 - known if len(turn) else 0
        legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
        faults = np.bincount(fault, minlength=4).tolist()
        yield {"conv": conv, "summary": {"gaps": gaps, "blank": faults[3], "duplicate": faults[2], "truncated": faults[1], "illegal": len(turns) - 1 - legal, "cost": cost, "audit": audit}}
        place = 0
        for row, (edits, roles) in zip(rows["id"], steps(turns, audit), strict=True):
            yield {"conv": conv, "id": row.as_py(), "place": place, "edits": edits, "roles": roles}
            place += len(edits)


#: Initials of the roles by number; the last stands for all others.
ROLES = np.frombuffer(b"suax", np.uint8)
SUMMARY = "struct<gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string>"


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its repaired turns.

    ``turns`` has the key, turn (a whole number), role and text; other columns
    are ignored.  A conversation's turns are taken by number, nulls first,
    those with one number by role and text; equal turns stand together.  A null role or
    text counts as one space.  Returns

    * a row per conversation: key, gaps (missing turn numbers), blank,
      duplicate and truncated (turns by their first fault), illegal (adjacent
      roles that may not follow each other), cost, and audit (the initials of
      the edits: Keep, Rerole, Delete, Insert);
    * the repaired turns: key, place (from 0), role, text.  A conversation
      that loses all its turns has none.

    A role counts by its initial; a turn of an unknown role can only be given
    another or deleted.  A null key is a conversation of its own.  An empty
    table gives no rows.  Turns meet by conversation without their texts: the
    task that repairs a conversation holds some tens of bytes for each turn.
    """
    spark = turns.sparkSession
    kind = turns.schema[key].dataType.simpleString()
    filled = lambda c: F.coalesce(turns[c].cast("string"), F.lit(" "))
    rows = turns.select(turns[key].alias("conv"), turns["turn"].cast("long").alias("turn"), filled("role").alias("role"), filled("text").alias("text"))
    rows = saved(spark, rows.withColumn("id", F.monotonically_increasing_id()), "turns")

    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    blank, cut = ~F.col("text").rlike(f"[^{SPACE}]"), ~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    marks = saved(spark, rows.select("id", "conv", "turn", "role", F.substring("text", 1, 32).alias("opening"), F.xxhash64("role", "text").alias("same"), F.xxhash64(F.lit(1), "role", "text").alias("same_too"), role.alias("initial"), F.when(blank, 3).when(cut, 1).otherwise(0).alias("fault")), "turn-marks")
    firsts = marks.groupBy("conv", "same", "same_too").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn", "id"))["id"].alias("first"))
    again = marks.select("id").join(firsts.select(F.col("first").alias("id")), "id", "left_anti").withColumn("again", F.lit(True))
    code = F.col("initial") * 4 + F.when(F.col("again") & (F.col("fault") != 3), 2).otherwise(F.col("fault"))
    ordered = marks.join(again, "id", "left").select("conv", "turn", "role", "opening", "same", "id", code.alias("code")).repartition("conv")
    ordered = ordered.sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "opening", "same", "id").select("conv", "turn", "id", "code")

    schema = spark.createDataFrame([], f"conv {kind}, id long, place long, edits string, roles string, summary {SUMMARY}").schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _repairs(batches)
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_pylist(some, to_arrow_schema(schema))

    found = saved(spark, map_batches(ordered, work, schema), "repairs")
    each = found.where("edits != ''").select("id", "place", "edits", "roles", F.explode(F.sequence(F.lit(1), F.length("edits"))).alias("k"))
    edit, role = (F.substr(F.col(c), F.col("k"), F.lit(1)) for c in ("edits", "roles"))
    repaired = rows.select("id", "conv", F.col("role").alias("own"), "text").join(each, "id").select(
        F.col("conv").alias(key),
        (F.col("place") + F.col("k") - 1).alias("place"),
        F.when(edit == "K", F.col("own")).when(role == "u", "user").otherwise("assistant").alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"),
    )
    return found.where("summary is not null").select(F.col("conv").alias(key), "summary.*"), repaired


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines: key, sha256.

    ``turns`` has the key, place, role and text, none of the last three null.
    Texts are read as a stream, so a conversation may be longer than memory.
    """
    kind = turns.schema[key].dataType.simpleString()
    lines = turns.select(F.col(key).alias("conv"), "place", F.concat("role", F.lit(":"), "text").alias("line"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, conv, done = None, None, []
        for batch in batches:
            for key, line in zip(batch["conv"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if digest is None or key != conv:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    digest, conv = sha256(line.encode()), key
                else:
                    digest.update(b"\n" + line.encode())
        if digest:
            done.append((conv, digest.hexdigest()))
        yield pa.RecordBatch.from_pylist([{"conv": k, "sha256": d} for k, d in done], to_arrow_schema(schema))

    schema = turns.sparkSession.createDataFrame([], f"conv {kind}, sha256 string").schema
    return map_batches(lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line"), work, schema).withColumnRenamed("conv", key)
