"""Repairs conversations whose turns were lost, emptied, cut off, repeated or given a wrong role.

A well-formed conversation is empty, or a system turn that may be missing followed by
pairs of a user's and an assistant's turn.  Turns are kept, deleted or given another
role, and empty turns are inserted, at the lowest total cost.

Each turn is reduced to one letter (role and fault).  Short runs of letters are solved by
a depth-first branch and bound search for every role they may follow and end with, and
the runs of a conversation are then joined in order.  Only letters of a conversation meet
in one row, so a very long one needs no more memory there than its list of edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotab.llm.text import as_bytes, written

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1

# Turns of one run, as a power of two.
RUN_BITS = 6

# Solved runs that a task remembers.
RUNS_KEPT = 100_000

# What a conversation may end with so far: nothing, a system, a user's or an assistant's turn; and which turn may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL_PAIRS = ("su", "ua", "au")

# Inserted turns that end a conversation properly.
ENDINGS = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

# A turn's letter is its role's initial (x: another role), upper-case when it is cut off,
# and one of the digits 0 to 3 (s, u, a, x) when it must be deleted.
LETTERS = "suax"


def _least(letter: str) -> int:
    """What a turn costs at least, whatever surrounds it."""
    if letter.isdigit():
        return DELETE
    return (CUT_OFF if letter.isupper() else 0) + (REROLE if letter in "xX" else KEEP)


def solve_run(letters: str, before: int) -> dict[int, tuple[int, str]]:
    """The cheapest edits (cost, audit) of a run that follows ``before``, for each turn it can end with.

    Of equally cheap edits the audit that comes first in ASCII order wins.
    """
    bounds = [0] * (len(letters) + 1)
    for n in range(len(letters) - 1, -1, -1):
        bounds[n] = bounds[n + 1] + _least(letters[n])
    best: dict[int, tuple[int, str]] = {}
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, before, 0, "")]
    while stack:
        n, state, cost, audit = stack.pop()
        # No ending can improve on what is known.
        if len(best) == 4 and all(found[0] < cost + bounds[n] for found in best.values()):
            continue
        # An equal or better way to the same place was followed already.
        if reached.get((n, state), (cost + 1, "")) <= (cost, audit):
            continue
        reached[n, state] = cost, audit
        if n == len(letters):
            best[state] = min(best.get(state, (cost, audit)), (cost, audit))
            continue
        letter = letters[n]
        following = ASSISTANT if state == USER else USER
        steps = [(n, following, cost + INSERT, audit + "I"), (n + 1, state, cost + DELETE, audit + "D")]
        if not letter.isdigit():
            extra = CUT_OFF if letter.isupper() else 0
            steps.append((n + 1, following, cost + REROLE + extra, audit + "R"))
            if (state, letter.lower()) in NEXT:
                steps.append((n + 1, NEXT[state, letter.lower()], cost + KEEP + extra, audit + "K"))
        # The last one is followed first.
        stack.extend(steps)
    return best


def solve(runs: list[str], solve_one: Callable[[str, int], dict] = solve_run) -> tuple[int, str]:
    """The cheapest edits (cost, audit) of a conversation given as runs of letters."""
    # Per last turn: cost, place of its audit among the others', and the step that led there.
    ways = {NOTHING: (0, 0, None)}
    for letters in runs:
        found: dict[int, tuple] = {}
        for state, (cost, rank, _) in ways.items():
            for end, (more, audit) in solve_one(letters, state).items():
                way = (cost + more, rank, audit, state)
                found[end] = min(found.get(end, way), way)
        # Audits of different last turns differ within the turns they share, so ranks decide as whole audits would.
        ranks = {end: n for n, end in enumerate(sorted(found, key=lambda end: found[end][1:3]))}
        ways = {end: (cost, ranks[end], (audit, ways[state][2])) for end, (cost, _, audit, state) in found.items()}
    cost, _, ending, trail = min((cost + INSERT * len(ENDINGS[end]), rank, ENDINGS[end], trail) for end, (cost, rank, trail) in ways.items())
    parts = [ending]
    while trail:
        audit, trail = trail
        parts.append(audit)
    return cost, "".join(reversed(parts))


def steps_of(audit: str, runs: list[str]) -> list[list[str]]:
    """Per run and turn, what becomes of it: = (stays), - (goes), u or a (new role), and U or A for turns inserted around it."""
    steps, state, at = [], NOTHING, 0
    letter_of = {USER: "u", ASSISTANT: "a"}
    for letters in runs:
        own = []
        for letter in letters:
            step = ""
            while not step or step[-1].isupper():
                edit = audit[at]
                at += 1
                if edit == "D":
                    step += "-"
                elif edit == "K":
                    state = NEXT[state, letter.lower()]
                    step += "="
                else:
                    state = ASSISTANT if state == USER else USER
                    step += letter_of[state] if edit == "R" else letter_of[state].upper()
            own.append(step)
        steps.append(own)
    steps[-1][-1] += {"": "", "I": "A", "II": "UA"}[audit[at:]]
    return steps


def _letters(turns: DataFrame) -> DataFrame:
    """Turns in order (place) with their fault, letter and run."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.select(F.struct("conv_id").alias("conv"), F.col("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256))
    # Equal keys go to one partition, and a long conversation over several.
    order = ["conv", F.col("turn").asc_nulls_first(), "role", "digest"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(placed.withColumn("place", F.monotonically_increasing_id()), "repair-turns")
    firsts = placed.groupBy("conv", "role", "digest").agg(F.min("place").alias("first"))
    marked = placed.join(firsts, ["conv", "role", "digest"])
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+$", ""), -1, 1)
    fault = (F.when(last == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(initial, LETTERS, "0123"))
              .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    return marked.withColumn("fault", fault).select(
        "conv", "turn", "role", "text", "place", "fault", letter.alias("letter"), F.shiftright("place", RUN_BITS).alias("run")
    )


def _solved(runs: DataFrame) -> DataFrame:
    """Per conversation with its ``runs`` (run, letters): illegal, cost, audit and the steps of each run."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solve_once = lru_cache(maxsize=RUNS_KEPT)(solve_run)
        for batch in batches:
            columns: dict[str, list] = {"illegal": [], "cost": [], "audit": [], "steps": []}
            for own in batch["runs"].to_pylist():
                letters = [run["letters"] for run in own]
                roles = "".join(letters).lower().translate(str.maketrans("0123", LETTERS))
                cost, audit = solve(letters, solve_once)
                columns["illegal"].append(sum(roles[n:n + 2] not in LEGAL_PAIRS for n in range(len(roles) - 1)))
                columns["cost"].append(cost)
                columns["audit"].append(audit)
                columns["steps"].append([{"run": run["run"], "steps": steps} for run, steps in zip(own, steps_of(audit, letters), strict=True)])
            steps = pa.list_(pa.struct([("run", pa.int64()), ("steps", pa.list_(pa.string()))]))
            types = [pa.int64(), pa.int64(), pa.string(), steps]
            arrays = [pa.array(v, t) for v, t in zip(columns.values(), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv"], *arrays], ["conv", *columns])

    conv = runs.schema["conv"].dataType.simpleString()
    return runs.mapInArrow(work, f"conv {conv}, illegal long, cost long, audit string, steps array<struct<run: long, steps: array<string>>>")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report per conversation, of ``turns`` (conv_id, turn, role, text).

    Repaired turns have conv_id, place and part (their order), turn (null for inserted
    ones), role and text.  The report has conv_id; gaps, the turn numbers missing between
    the first and the last; the number of blank, duplicate and truncated turns (the first
    of these that holds: no visible character, role and text seen earlier, last visible
    character not ``.``, ``!`` or ``?``); illegal, neighbouring turns whose roles cannot follow
    each other; cost and audit, the edits in order: Keep, Rerole, Delete, Insert.

    Turns are taken by number, those without one first; ties by role and a digest of the
    text.  A null role or text counts as one space, and rows without a conversation
    form one.  Repeated rows are duplicates.  Extra columns are ignored, and an empty
    table gives empty results.
    """
    rows = written(_letters(turns), "repair-letters")
    is_fault = {name: F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")}
    in_order = F.array_sort(F.collect_list(F.struct("place", "letter")))
    runs = rows.groupBy("conv", "run").agg(F.array_join(F.transform(in_order, lambda x: x["letter"]), "").alias("letters"), *is_fault.values())
    whole = runs.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("run", "letters"))).alias("runs"), *[F.sum(name).alias(name) for name in is_fault]
    )
    whole = written(whole, "repair-runs")
    solved = written(_solved(whole.select("conv", "runs")), "repair-solved")

    numbers = rows.groupBy("conv", "turn").agg(F.lit(1).alias("one")).groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    report = whole.drop("runs").join(solved.drop("steps"), "conv").join(numbers, "conv").select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    steps = solved.select("conv", F.explode("steps").alias("own")).select("conv", "own.run", "own.steps")
    # A run can hold the last turns of one conversation and the first of the next.
    first = rows.groupBy("conv", "run").agg(F.min("place").alias("first"))
    edited = rows.join(steps.join(first, ["conv", "run"]), ["conv", "run"])
    step = F.get("steps", (F.col("place") - F.col("first")).cast("int"))
    parts = edited.select("conv", "place", "turn", "role", "text", F.posexplode(F.split(step, "")).alias("part", "what")).where("what not in ('-', '')")
    new_role = F.when(F.lower("what") == "u", "user").when(F.lower("what") == "a", "assistant").otherwise(F.col("role"))
    inserted = F.col("what").isin("U", "A")
    repaired = parts.select(
        "conv.conv_id", "place", "part", F.when(~inserted, F.col("turn")).alias("turn"), new_role.alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
    return repaired, report


def turn_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: conv_id, repaired_sha256.

    A digest needs its turns in order, so a task reads those of a conversation as a stream.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(batch["conv"].to_pylist(), as_bytes(batch["role"]), as_bytes(batch["text"]), strict=True):
                if state is None or conv != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv, sha256()
                else:
                    state.update(b"\n")
                state.update(role + b":" + text)
            yield of_rows(done, batch["conv"].type)
        if state is not None:
            yield of_rows([(current, state.hexdigest())], batch["conv"].type)

    def of_rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv", "sha"])

    rows = repaired.select(F.struct("conv_id").alias("conv"), "place", "part", "role", "text")
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "place", "part").select("conv", "role", "text")
    found = ordered.mapInArrow(digest, f"conv {ordered.schema['conv'].dataType.simpleString()}, sha string")
    return found.select("conv.conv_id", F.col("sha").alias("repaired_sha256"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``repair`` and the digest of the repaired turns for each conv_id in ``conversations``.

    Conversations without turns have zeros, an empty audit and the digest of nothing.
    """
    repaired, report = repair(turns)
    ids = conversations.select(F.struct("conv_id").alias("conv")).distinct()
    facts = report.select(F.struct("conv_id").alias("conv"), *report.columns[1:])
    digests = turn_digests(repaired).select(F.struct("conv_id").alias("conv"), "repaired_sha256")
    joined = ids.join(facts, "conv", "left").join(digests, "conv", "left")
    return joined.select(
        "conv.conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in report.columns[1:-1]],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(sha256(b"").hexdigest())).alias("repaired_sha256"),
    )
