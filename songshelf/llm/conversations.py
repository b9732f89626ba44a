"""Repair the structure of chat conversations with minimum-cost edits.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A turn can be kept
(K), reassigned to the expected role (R) or deleted (D), and an empty turn can be inserted (I).

Turns are shuffled once, by conversation, and sorted within each partition. A dynamic program streams through them in
reverse, carrying four costs between Arrow batches and storing one byte of backpointers per turn. Spark's external sort
then reverses the partition, spilling very large conversations and their backpointers to disk, and a forward pass
follows the backpointers. No task has to hold an entire conversation in memory.

Edge cases: null text is blank. Roles are matched by initial, and null or unknown roles must be changed. Null turn
numbers sort first, and ties are ordered by role and then text; a repeated row is a duplicate. Rows with a null
``conv_id`` form one conversation. Among equal-cost repairs, the lexicographically smallest edit sequence is chosen.
Texts are compared in full at any length. Empty input gives empty output, and other columns are ignored whatever their
names.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAULTS = ("blank", "duplicate", "truncated")

# The state is set by the last repaired turn. An assistant turn is expected after a user turn, otherwise a user turn.
_STATES = _EMPTY, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
_NEXT_STATES = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_TURNS_TO_COMPLETE = (0, 2, 1, 0)
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# A backpointer is a 2-bit index into this string. Each turn packs four of them, one per state, into a byte.
_EDIT_CODES = "DIKR"
_WHITESPACE = " \t\n\x0b\x0c\r"
_FRAME_ROWS, _FRAME_CHARACTERS = 10_000, 1 << 23

_TURN_SCHEMA = "conv_id string, turn string, role string, text string, fault string"
_STEP_SCHEMA = (
    "conv_id string, step long, edit string, cost long, turn string, fault string, old_role string, role string,"
    " text string"
)
_REPORT_SCHEMA = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
    " repaired_sha256 string, audit string"
)


class EditCosts(NamedTuple):
    """The cost of each edit, plus a penalty for retaining a ``truncated`` turn. Keeping a turn is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class _RepairStep(NamedTuple):
    conv_id: str | None
    step: int
    edit: str
    cost: int
    turn: str | None
    fault: str | None
    old_role: str | None
    role: str | None
    text: str | None


def plan_repairs(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return one row per ``edit``, numbered by ``step``, for a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row has the edit's ``cost``, the ``turn`` and ``old_role`` it applies to, and that turn's first matching
    ``fault``: blank, duplicate (same role and text as an earlier turn) or truncated (does not end in ``.``, ``!`` or
    ``?``). Blank and duplicate turns are always deleted. ``role`` is the repaired role, or null for a deleted turn.
    """
    steps_df = _map_repair_steps(turns, costs, lambda steps: steps, _STEP_SCHEMA)
    return steps_df.withColumn("turn", F.col("turn").cast("long"))


def repair(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return the repaired conversations as ``conv_id``, ``turn`` (consecutive from 0), ``role`` and ``text``."""

    def to_repaired_turns(steps: Iterator[_RepairStep]) -> Iterator[tuple]:
        retained_steps = (step for step in steps if step.edit != "D")
        return (
            (step.conv_id, index, step.role, step.text)
            for index, step in enumerate(retained_steps)
        )

    return _map_repair_steps(
        turns,
        costs,
        to_repaired_turns,
        "conv_id string, turn long, role string, text string",
    )


def report_repairs(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return one summary row per conversation, aggregating its ``plan_repairs`` steps in a streaming pass.

    The row counts missing turn numbers (``gaps``), each fault type, and ``illegal`` transitions between adjacent roles.
    ``audit`` is the sequence of edit codes, and ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.
    """
    reports_df = _map_repair_steps(
        turns, costs, lambda steps: [_summarize_steps(steps)], _REPORT_SCHEMA
    )
    return reports_df.select(
        "conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"
    )


def _map_repair_steps(
    turns: DataFrame,
    costs: EditCosts,
    to_rows: Callable[[Iterator[_RepairStep]], Iterable],
    schema: str,
) -> DataFrame:
    """Apply ``to_rows`` to each conversation's steps. IDs are passed as strings to avoid precision loss in pandas."""
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise ValueError(f"Every edit must cost something: {costs}")

    def trace_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        return _batch_rows(
            output
            for _, group in groupby(rows, attrgetter("conv_id"))
            for output in to_rows(_follow_backpointers(group, costs))
        )

    backpointers_df = _flag_faults_and_reverse(turns).mapInPandas(
        lambda batches: _add_backpointers(batches, costs),
        f"{_TURN_SCHEMA}, pointers byte, place long",
    )
    result_df = backpointers_df.sortWithinPartitions(F.desc("place")).mapInPandas(
        trace_partition, schema
    )
    return result_df.withColumn(
        "conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType)
    )


def _flag_faults_and_reverse(turns: DataFrame) -> DataFrame:
    """Add ``fault`` and sort turns in reverse. Duplicate detection is sort-based to avoid an in-memory set of texts."""
    partitioned_df = turns.select(
        "conv_id", F.col("turn").cast("long"), "role", "text"
    ).repartition("conv_id")
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    last_character = F.right(
        F.rtrim(F.coalesce("text", F.lit("")), F.lit(_WHITESPACE)), F.lit(1)
    )
    fault = (
        F.when(last_character == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~last_character.isin(*".!?"), "truncated")
    )
    sorted_df = partitioned_df.withColumn("copy", occurrence).sortWithinPartitions(
        *partitioned_df.columns, "copy", ascending=False
    )
    string_cols = (F.col(name).cast("string") for name in partitioned_df.columns)
    return sorted_df.select(*string_cols, fault.alias("fault"))


def _add_backpointers(
    batches: Iterator[pd.DataFrame], costs: EditCosts
) -> Iterator[pd.DataFrame]:
    """Add each turn's packed backpointers (``pointers``) and its offset in the partition (``place``).

    Only the states' relative costs matter. These take few distinct values, so the edit choices are memoized.
    """
    terminal_costs = tuple(costs.insert * missing for missing in _TURNS_TO_COMPLETE)
    cache = {}
    current_conv_id = object()
    suffix_costs = terminal_costs
    offset = 0
    for batch in batches:
        pointers = bytearray()
        for conv_id, role, fault in zip(
            batch["conv_id"], batch["role"], batch["fault"]
        ):
            if conv_id != current_conv_id:
                current_conv_id = conv_id
                suffix_costs = terminal_costs
            key = suffix_costs, _role_initial(role), fault
            suffix_costs, packed_pointers = cache.get(key) or cache.setdefault(
                key, _choose_best_edits(*key, costs)
            )
            pointers.append(packed_pointers)
        yield batch.assign(
            pointers=memoryview(pointers).cast("b").tolist(),
            place=range(offset, offset + len(batch)),
        )
        offset += len(batch)


def _choose_best_edits(
    suffix_costs: tuple[int, ...], initial: str, fault: str | None, costs: EditCosts
) -> tuple[tuple[int, ...], int]:
    """Given the per-state costs after a turn, return the relative costs before it and the packed backpointers."""

    def choose_edit(
        state: int, edits: str, next_costs: list[int] | tuple[int, ...]
    ) -> tuple[int, str]:
        transitions = (
            (edit, _transition(edit, state, initial, fault, costs)) for edit in edits
        )
        return min(
            (transition[0] + next_costs[transition[1]], edit)
            for edit, transition in transitions
            if transition
        )

    choices = [choose_edit(state, "DKR", suffix_costs) for state in _STATES]
    for _ in _STATES:
        current_costs = [cost for cost, _ in choices]
        choices = [
            min(choices[state], choose_edit(state, "I", current_costs))
            for state in _STATES
        ]
    packed_pointers = sum(
        _EDIT_CODES.index(edit) << 2 * state for state, (_, edit) in enumerate(choices)
    )
    return tuple(cost - min(choices)[0] for cost, _ in choices), packed_pointers


def _transition(
    edit: str, state: int, initial: str, fault: str | None, costs: EditCosts
) -> tuple[int, int] | None:
    """Return the cost and next state for an edit at a turn, or None if the edit is not allowed."""
    if edit == "D":
        return costs.delete, state
    if edit == "I":
        return costs.insert, _NEXT_STATES[state]
    if fault in ("blank", "duplicate"):
        return None
    penalty = costs.truncated if fault else 0
    if edit == "R":
        return penalty + costs.rerole, _NEXT_STATES[state]
    if state == _EMPTY and initial == "s":
        return penalty, _AFTER_SYSTEM
    return (
        (penalty, _NEXT_STATES[state]) if initial == _EXPECTED_ROLES[state][0] else None
    )


def _follow_backpointers(turns: Iterable, costs: EditCosts) -> Iterator[_RepairStep]:
    """Yield the repair steps for one conversation by following its backpointers."""
    state, step = _EMPTY, 0
    for turn in turns:
        while (edit := _EDIT_CODES[turn.pointers >> 2 * state & 3]) == "I":
            yield _RepairStep(
                turn.conv_id,
                step,
                edit,
                costs.insert,
                None,
                None,
                None,
                _EXPECTED_ROLES[state],
                "",
            )
            state, step = _NEXT_STATES[state], step + 1
        role = {"K": turn.role, "R": _EXPECTED_ROLES[state]}.get(edit)
        cost, state = _transition(
            edit, state, _role_initial(turn.role), turn.fault, costs
        )
        yield _RepairStep(
            turn.conv_id,
            step,
            edit,
            cost,
            turn.turn,
            turn.fault,
            turn.role,
            role,
            turn.text,
        )
        step += 1
    while _TURNS_TO_COMPLETE[state]:
        yield _RepairStep(
            turn.conv_id,
            step,
            "I",
            costs.insert,
            None,
            None,
            None,
            _EXPECTED_ROLES[state],
            "",
        )
        state, step = _NEXT_STATES[state], step + 1


def _summarize_steps(steps: Iterator[_RepairStep]) -> tuple:
    fault_counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    gaps = illegal = cost = 0
    prev_turn_number = prev_initial = None
    separator = ""
    for step in steps:
        audit += step.edit.encode()
        cost += step.cost
        if step.edit != "D":
            digest.update(f"{separator}{step.role}:{step.text}".encode())
            separator = "\n"
        if step.edit != "I":
            fault_counts[step.fault] += 1
            initial = _role_initial(step.old_role)
            turn_number = None if step.turn is None else int(step.turn)
            illegal += (
                prev_initial is not None
                and prev_initial + initial not in _VALID_ROLE_TRANSITIONS
            )
            gaps += (
                0
                if prev_turn_number is None
                else max(turn_number - prev_turn_number - 1, 0)
            )
            prev_initial = initial
            prev_turn_number = turn_number
    counts = (
        min(gaps, 2**63 - 1),
        *(fault_counts[fault] for fault in FAULTS),
        illegal,
        cost,
    )
    return step.conv_id, *counts, digest.hexdigest(), audit.decode()


def _role_initial(role: str | None) -> str:
    return role[:1] if role else ""


def _batch_rows(rows: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    """Batch rows into pandas DataFrames bounded by row count and text size. The last field must be the text."""
    buffer, num_chars = [], 0
    for row in rows:
        buffer.append(tuple(row))
        num_chars += len(row[-1] or "")
        if len(buffer) == _FRAME_ROWS or num_chars > _FRAME_CHARACTERS:
            yield pd.DataFrame(buffer)
            buffer, num_chars = [], 0
    if buffer:
        yield pd.DataFrame(buffer)
