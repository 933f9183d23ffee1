"""Repair of conversation structure by the cheapest edits, with an audit of them.

A well-formed conversation is an optional system turn, then user and assistant in
turn; a role counts by its first letter. Blank turns and repeats of an earlier
(role, text) have to go. The edits are

* ``K`` keep a turn, free;
* ``R`` give it the role user or assistant, 2;
* ``D`` delete it, 3;
* ``I`` insert an empty user or assistant turn anywhere, 2;

and a turn that stays although its text breaks off costs 1 more. Of the cheapest
repairs the one whose edits read first in ASCII order is taken.

This is a shortest path (Viterbi) over four states: nothing yet, after system,
after user, after assistant. So that a conversation of any length spreads over
tasks, its turns are cut into chunks, and the path is found by rank convergence:
each chunk computes the costs to the end from a speculative cost vector behind
it, and chunks are run again with the vector of the chunk after them until the
vectors differ by constants only, which do not matter. Then the edits are traced
forward through the stitched costs.

Texts stay out of this. Turns are told apart by a digest of their text, and only
turns that are kept are joined with their texts at the end.

Defined results for odd input: turns without a conversation identifier are left
out; a null role is empty and fits nowhere, a null text is blank; turns are
ordered by number, nulls first, those of one number by role and text digest;
identical turns are repeats of the first; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypotheca.operators.relational import with_group_totals
from hypotheca.sources.sinks import materialize

ROWS_PER_CHUNK = 4096
WHITE_SPACE = " \t\n\x0b\f\r"
RETAG, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1

# States: what the repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPOKEN = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the state after the next user or assistant turn
KEPT = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
FINISHED = (0, 2 * INSERT, INSERT, 0)  # cost to a well-formed end from each state
SPECULATIVE = (0, 0, 0, 0)
MUST_GO = "x"  # in a chunk's steps; else the role's first letter, capital when the text breaks off


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs from each state when turns may be inserted first."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return min(costs[NOTHING], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


@cache
def _choices(step: str, after: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """Edits of one turn from ``state``: cost to the end, edit, next state."""
    more = BROKEN_OFF * step.isupper()
    found = [(DELETE + after[state], "D", state), (RETAG + more + after[SPOKEN[state]], "R", SPOKEN[state])]
    kept = KEPT.get((step.lower(), state))
    return found if kept is None else [*found, (more + after[kept], "K", kept)]


@cache
def _before(step: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a turn from the costs after it, less their minimum."""
    if step == MUST_GO:
        return after
    costs = _with_inserts([min(_choices(step, after, state))[0] for state in range(4)])
    return tuple(c - min(costs) for c in costs)


@cache
def _edits(step: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first edits in ASCII order that are cheapest from ``state`` up to and with this turn, and the next state."""
    if step == MUST_GO:
        return "D", state
    costs = _with_inserts([min(_choices(step, after, s))[0] for s in range(4)])
    edits = ""
    while True:
        best = {edit: then for cost, edit, then in _choices(step, after, state) if cost == costs[state]}
        if INSERT + costs[SPOKEN[state]] == costs[state] and "D" not in best:
            edits, state = edits + "I", SPOKEN[state]
        else:
            edit = min(best)
            return edits + edit, best[edit]


def _costs_after(steps: str, behind: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The cost vector behind every turn of a chunk, and first that before the chunk."""
    vectors = [behind]
    for step in reversed(steps):
        vectors.append(_before(step, vectors[-1]))
    return vectors[::-1]


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per distinct turn without its text: how many copies there are, and
    whether it is the first of its role and text in the conversation."""
    text = F.coalesce("text", F.lit(""))
    said = F.rtrim(text, F.lit(WHITE_SPACE))
    rows = (turns.where("conv_id IS NOT NULL")
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.unhex(F.sha2(text, 256)).alias("said"),
                    (said == "").alias("blank"), (~F.substring(said, -1, 1).isin(*".!?")).alias("broken_off"))
            .groupBy("conv_id", "turn", "role", "said", "blank", "broken_off").agg(F.count(F.lit(1)).alias("copies")))
    rows = with_group_totals(materialize(rows, "distinct_turns"), ["conv_id", "role", "said"],
                             [F.min(F.struct("turn")).alias("_first")])
    return rows.withColumn("first", F.col("_first.turn").eqNullSafe(F.col("turn"))).drop("_first")


def chunked(rows: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Chunks of each conversation in order (``place``), with a letter per turn in
    ``steps``, the role and digest of the turns that may stay, and fault counts."""
    order = ["conv_id", "turn", "role", "said"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if chunk is None or chunk["conv_id"] != row.conv_id or len(chunk["steps"]) >= rows_per_chunk:
                    if chunk:
                        done.append(chunk)
                    chunk = {"conv_id": row.conv_id, "place": row.place, "steps": "", "turns": [], "blank": 0, "duplicate": 0,
                             "truncated": 0, "illegal": 0, "first_letter": row.role[:1], "last_letter": None}
                letter, stays = row.role[:1], row.first and not row.blank
                if chunk["last_letter"] is not None:
                    chunk["illegal"] += (chunk["last_letter"] + letter) not in ("su", "ua", "au")
                chunk["illegal"] += row.copies - 1
                chunk["last_letter"] = letter
                chunk["blank"] += row.copies * row.blank
                chunk["duplicate"] += (row.copies - row.first) * (not row.blank)
                if stays:
                    step = letter if letter and letter in "sua" else "o"
                    chunk["steps"] += step.upper() if row.broken_off else step
                    chunk["truncated"] += row.broken_off
                    chunk["turns"].append({"role": row.role, "said": row.said})
                chunk["steps"] += MUST_GO * (row.copies - stays)
            yield pd.DataFrame(done, columns=CHUNK_FIELDS)
        if chunk:
            yield pd.DataFrame([chunk], columns=CHUNK_FIELDS)

    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    conv_type = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(cut, f"conv_id {conv_type}, {CHUNK_SCHEMA}")


CHUNK_SCHEMA = ("place bigint, steps string, turns array<struct<role: string, said: binary>>, blank bigint, duplicate bigint, "
                "truncated bigint, illegal bigint, first_letter string, last_letter string")
CHUNK_FIELDS = ["conv_id", "place", "steps", "turns", "blank", "duplicate", "truncated", "illegal", "first_letter", "last_letter"]


def converged_costs(chunks: DataFrame) -> DataFrame:
    """The chunks with the cost vector ``behind`` each, by rank convergence."""
    in_order = Window.partitionBy("conv_id").orderBy("place")
    following = F.coalesce(F.lead("ahead").over(in_order), F.array(*map(F.lit, FINISHED)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ahead = [_costs_after(steps, tuple(map(int, behind)))[0] if stale else tuple(map(int, old)) for steps, behind, stale, old
                     in zip(batch["steps"], batch["behind"], batch["stale"], batch["ahead"])]
            yield batch.assign(ahead=ahead, stale=False)

    last = F.lead("place").over(in_order).isNull()
    guess = F.array(*map(F.lit, SPECULATIVE))
    costs = chunks.select("conv_id", "place", "steps", F.when(last, F.array(*map(F.lit, FINISHED))).otherwise(guess).alias("behind"),
                          guess.alias("ahead"), F.lit(True).alias("stale"))
    while True:
        costs = materialize(costs.mapInPandas(run, costs.schema), "conversation_costs")
        costs = costs.withColumn("_next", following).withColumn("stale", F.col("_next") != F.col("behind"))
        costs = costs.withColumn("behind", F.col("_next")).drop("_next")
        if costs.where("stale").isEmpty():
            return costs.select("conv_id", "place", "behind")


def _exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The state in which each chunk is left, per state in which it is entered."""
    for batch in batches:
        exits = []
        for steps, behind in zip(batch["steps"], batch["behind"]):
            states = list(range(4))
            for step, after in zip(steps, _costs_after(steps, tuple(map(int, behind)))[1:]):
                states = [_edits(step, after, state)[1] for state in states]
            exits.append(states)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "place": batch["place"], "exits": exits})


def _traced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every chunk's edits, their cost, and the turns that it leaves."""
    for batch in batches:
        audits, costs, kept = [], [], []
        for steps, behind, state, last, turns in zip(*(batch[c] for c in ("steps", "behind", "entry", "last", "turns"))):
            audit, cost, left, sources = [], 0, [], iter(turns)
            for step, after in zip(steps, _costs_after(steps, tuple(map(int, behind)))[1:]):
                edits, then = _edits(step, after, state)
                for _ in edits[:-1]:
                    state = SPOKEN[state]
                    left.append({"role": ROLES[state], "said_by": None, "said": None})
                source = None if step == MUST_GO else next(sources)
                if edits[-1] != "D":
                    role = source["role"] if edits[-1] == "K" else ROLES[then]
                    left.append({"role": role, "said_by": source["role"], "said": source["said"]})
                    cost += BROKEN_OFF * step.isupper()
                audit.append(edits)
                state = then
            while last and FINISHED[state]:
                state = SPOKEN[state]
                left.append({"role": ROLES[state], "said_by": None, "said": None})
                audit.append("I")
            audits.append("".join(audit))
            costs.append(cost + sum(audits[-1].count(e) * c for e, c in (("R", RETAG), ("D", DELETE), ("I", INSERT))))
            kept.append(left)
        yield batch[TRACE_FIELDS].assign(audit=audits, cost=costs, kept=kept)


TRACE_FIELDS = ["conv_id", "place", "blank", "duplicate", "truncated", "illegal"]


def plan_repairs(rows: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Faults, edits and the turns left per chunk of each conversation, from its ``distinct_turns``."""
    chunks = materialize(chunked(rows, rows_per_chunk), "conversation_chunks")
    chunks = materialize(chunks.join(converged_costs(chunks), ["conv_id", "place"]), "conversation_chunks")
    conv_type = chunks.schema["conv_id"].dataType.simpleString()
    exits = chunks.select("conv_id", "place", "steps", "behind").mapInPandas(
        _exits, f"conv_id {conv_type}, place bigint, exits array<int>")
    # One short array per chunk: the state on entry follows from the chunks before it.
    entries = (exits.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "exits"))).alias("c"))
               .select("conv_id", F.col("c.place").alias("place"), F.aggregate(
                   "c", F.array(F.lit(NOTHING)), lambda states, c: F.concat(states, F.array(
                       F.get(c["exits"], F.element_at(states, -1))))).alias("entry"))
               .select("conv_id", F.explode(F.arrays_zip("place", "entry")).alias("e")).where("e.place IS NOT NULL")
               .select("conv_id", "e.place", "e.entry"))
    in_order = Window.partitionBy("conv_id").orderBy("place")
    across = F.concat(F.lag("last_letter").over(in_order), F.col("first_letter"))
    known = chunks.join(entries, ["conv_id", "place"]).withColumns({
        "last": F.lead("place").over(in_order).isNull(),
        "illegal": F.col("illegal") + F.coalesce(~across.isin("su", "ua", "au"), F.lit(False)).cast("bigint")})
    return known.select(*TRACE_FIELDS, "steps", "turns", "behind", "entry", "last").mapInPandas(
        _traced, f"conv_id {conv_type}, place bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                 "audit string, cost bigint, kept array<struct<role: string, said_by: string, said: binary>>")


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place``, ``position`` (ordered together), ``role`` and ``text``."""
    left = plan.select("conv_id", "place", F.posexplode("kept").alias("position", "t")).select(
        "conv_id", "place", "position", "t.*")
    text = F.coalesce("text", F.lit(""))
    said = (turns.select("conv_id", F.coalesce("role", F.lit("")).alias("said_by"), F.unhex(F.sha2(text, 256)).alias("said"),
                         text.alias("text")).groupBy("conv_id", "said_by", "said").agg(F.first("text").alias("text")))
    return left.join(said, ["conv_id", "said_by", "said"], "left").select(
        "conv_id", "place", "position", "role", F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's lines, read in order and never held together."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
            if digest is None or conv_id != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per row of ``conversations`` (distinct ``conv_id``): missing turn numbers, faults,
    cost and audit of the repair, and a digest of the repaired conversation. One
    without turns has zeros, an empty audit and the digest of nothing."""
    rows = materialize(distinct_turns(turns), "conversation_turns")
    plan = materialize(plan_repairs(rows, rows_per_chunk), "conversation_repairs")
    gaps = rows.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    totals = plan.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in counts], F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "audit"))), lambda c: c["audit"]), "").alias("audit"))
    lines = repaired_turns(turns, plan).repartition("conv_id").sortWithinPartitions("conv_id", "place", "position")
    digests = lines.mapInPandas(_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    found = conversations.select("conv_id").join(gaps, "conv_id", "left").join(totals, "conv_id", "left").join(
        digests, "conv_id", "left")
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["gaps", *counts]],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
