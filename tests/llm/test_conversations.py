"""Test conversation repair against an exhaustive search over edit scripts. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from songshelf.llm import conversations
from songshelf.llm.conversations import FAULTS, EditCosts
from tests.helpers import sort_nulls_first, physical_plan, rows, settings
from tests.llm.corpus import with_conflicting_columns, split_words

COLUMNS = "conv_id long, turn long, role string, text string"


def reference_report(turns: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Compute the report for one conversation's ``(turn, role, text)`` rows by uniform-cost search of edit scripts."""
    turns, faults = sort_nulls_first(turns), []
    for index, (_, role, text) in enumerate(turns):
        words = split_words(text)
        is_duplicate = (role, text) in [turn[1:] for turn in turns[:index]]
        is_truncated = words and words[-1][-1] not in ".!?"
        faults.append(
            "blank"
            if not words
            else "duplicate" if is_duplicate else "truncated" if is_truncated else None
        )
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, index, role_initials, lines = heapq.heappop(heap)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            break
        if (index, role_initials) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((index, role_initials))
        candidate_edits = [
            ("I", costs.insert, role, "") for role in ("user", "assistant")
        ]
        if index < len(turns):
            heapq.heappush(
                heap,
                (cost + costs.delete, audit + "D", index + 1, role_initials, lines),
            )
            if faults[index] in (None, "truncated"):
                penalty, (_, original_role, text) = (
                    costs.truncated * bool(faults[index]),
                    turns[index],
                )
                candidate_edits += [("K", penalty, original_role or "?", text)]
                candidate_edits += [
                    ("R", penalty + costs.rerole, role, text)
                    for role in ("user", "assistant")
                ]
        for edit, edit_cost, role, text in candidate_edits:
            next_state = (
                index + (edit != "I"),
                role_initials + role[0],
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(heap, (cost + edit_cost, audit + edit, *next_state))
    turn_numbers = {number for number, _, _ in turns if number is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au")
        for a, b in pairwise((role or "?")[0] for _, role, _ in turns)
    )
    return (
        gaps,
        *map(faults.count, FAULTS),
        illegal_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=2, insert=1, truncated=2)]
)
def test_repairs_match_reference_across_arrow_batches(spark, costs):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 3 + ["system", "tool", None, ""]
    texts = ["Yes.", "Why? \n", "Go!", "Fine.", "and so", "é.\xa0", "", " \t", None]
    turns_by_conv = {
        conv_id: [
            tuple(map(rng.choice, ([None, *range(9)], roles, texts)))
            for _ in range(rng.randint(1, 8))
        ]
        for conv_id in [None, 2**62 + 1, 2**62 + 2, *range(600)]
    }
    df = spark.createDataFrame(
        [
            (conv_id, *turn)
            for conv_id, turns in turns_by_conv.items()
            for turn in turns
        ],
        COLUMNS,
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        reports = rows(conversations.report_repairs(df, costs))
    assert reports == sort_nulls_first(
        (conv_id, *reference_report(turns, costs))
        for conv_id, turns in turns_by_conv.items()
    )


def test_plans_and_applies_repairs(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hi."),
        ("assistant", "Hi."),
        ("user", "Hello"),
        ("user", "Bye."),
    ]
    records = [("c", 2**60 + index, *turn) for index, turn in enumerate(turns)]
    df = spark.createDataFrame(
        records, COLUMNS.replace("conv_id long", "conv_id string")
    )
    assert rows(conversations.plan_repairs(df).drop("conv_id", "text")) == [
        (0, "K", 0, 2**60, None, "system", "system"),
        (1, "I", 2, None, None, None, "user"),
        (2, "K", 0, 2**60 + 1, None, "assistant", "assistant"),
        (3, "D", 3, 2**60 + 2, "duplicate", "assistant", None),
        (4, "K", 1, 2**60 + 3, "truncated", "user", "user"),
        (5, "R", 2, 2**60 + 4, None, "user", "assistant"),
    ]
    repaired = conversations.repair(df)
    assert physical_plan(repaired).count("Exchange") == 1
    expected_turns = [turns[0], ("user", ""), *turns[2:4], ("assistant", "Bye.")]
    assert rows(repaired) == [
        ("c", index, *turn) for index, turn in enumerate(expected_turns)
    ]


def test_first_edit_depends_on_last_turn_in_long_conversation(spark):
    """Turns with unknown roles can take either role, so only the parity of the turn count determines a deletion."""
    for num_turns, expected_audit in (
        (100_000, "R" * 100_000),
        (100_001, "D" + "R" * 100_000),
    ):
        df = spark.range(num_turns).selectExpr(
            "1L AS conv_id", "id AS turn", "'bot' AS role", "id || '.' AS text"
        )
        assert rows(conversations.report_repairs(df), "audit") == [(expected_audit,)]


def test_handles_edge_cases(spark):
    long_text = "word " * 2_000_000 + "."
    turns = [(1, 0, "user", long_text)] * 2 + [
        (1, 3, "assistant", long_text),
        (2, None, None, None),
    ]
    df = with_conflicting_columns(spark.createDataFrame(turns, COLUMNS).coalesce(1))
    df = df.withColumns(
        dict.fromkeys(["copy", "fault", "place", "pointers", "cost"], F.lit("mine"))
    )
    assert rows(conversations.report_repairs(df).drop("repaired_sha256")) == [
        (1, 2, 0, 1, 0, 1, 3, "KDK"),
        (2, 0, 1, 0, 0, 0, 3, "D"),
    ]
    assert (
        rows(conversations.repair(df.limit(0)))
        == rows(conversations.report_repairs(df.limit(0)))
        == []
    )
    with pytest.raises(ValueError, match="must cost"):
        conversations.repair(df, EditCosts(insert=0))
