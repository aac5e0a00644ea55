"""Test single- and multi-block repairs against an exhaustive search. All turns are synthetic."""

import random
from dataclasses import astuple
from itertools import product

import pytest

from addrecon.llm import edit_paths
from addrecon.llm.conversations import repair_conversations
from addrecon.llm.edit_paths import END, LETTERS, START, EditCosts
from tests.llm.brute_force import (
    find_min_cost_repair,
    build_conversation_report,
    digest,
)
from tests.llm.corpora import with_conflicting_columns

ROLES = ("user", "assistant") * 4 + ("system", "tool", "usher", "", None)
TEXTS = (None, "", " \t", "Yes.", "Yes.", "Why? \n", "No", "Ça va ", "…")


def make_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return (
        with_conflicting_columns(df)
        .selectExpr("*", "1 AS load", "2 AS block")
        .coalesce(3)
    )


def generate_turns(rng, num_turns):
    return [
        (
            rng.choice([None, *range(-1, num_turns + 2)]),
            rng.choice(ROLES),
            (
                rng.choice(TEXTS)
                if rng.random() < 0.4
                else f"Line {n}{rng.choice('..!x')}"
            ),
        )
        for n in range(num_turns)
    ]


def collect_report(repairs):
    return {row[0]: row[1:] for row in repairs.report().collect()}


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(2, 2, 1, 0), EditCosts(9, 9, 1, 1)]
)
def test_shortest_path_minimizes_cost_and_breaks_ties_by_audit(costs):
    turn_types = list(
        product(("system", "user", "assistant", "tool"), ("{}.", "{}", ""))
    )
    for turns in (
        sequence
        for length in range(4)
        for sequence in product(turn_types, repeat=length)
    ):
        layers = [
            edit_paths.row_edges(role[:1].encode(), text == "", text == "{}", costs)
            for role, text in turns
        ]
        path = edit_paths.find_shortest_path(
            [*layers, edit_paths.closing_edges(costs)], START, END
        )
        rows = [(role, text.format(n)) for n, (role, text) in enumerate(turns)]
        actual = (path.cost, path.digits.translate(LETTERS))
        assert actual == find_min_cost_repair(rows, astuple(costs))[:2], rows


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hello!"),
        (1, "user", "Hello!"),
        (2, "user", "Good day."),
        (5, "assistant", " "),
        (6, "user", "What is"),
    ]
    repairs = repair_conversations(
        make_conversations_df(spark, [(1, *row) for row in rows])
    )
    expected_turns = [
        ("system", "Be brief."),
        ("user", "Hello!"),
        ("assistant", "Good day."),
    ]
    expected_digest = digest("\n".join(map(":".join, expected_turns)))
    assert collect_report(repairs) == {1: (2, 1, 1, 1, 2, 7, "KKDRDD", expected_digest)}
    assert sorted(repairs.turns().collect()) == [
        (1, n, *turn) for n, turn in enumerate(expected_turns)
    ]


@pytest.mark.parametrize("block_rows", [2, 1024])
def test_edge_case_conversations_match_brute_force(spark, many_partitions, block_rows):
    rng = random.Random(1)
    conversations = {
        conv_id: generate_turns(rng, rng.randint(1, 9))
        for conv_id in (None, *range(300))
    }
    conversations[-1] = [
        (0, "user", "a" * 3_000_000 + "?"),
        (1, "assistant", "Long."),
        (2**40, "user", ""),
    ]
    df = make_conversations_df(
        spark,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
    )
    assert collect_report(repair_conversations(df, block_rows=block_rows)) == {
        conv_id: build_conversation_report(
            [(turn, role or "", text or "") for turn, role, text in rows]
        )
        for conv_id, rows in conversations.items()
    }


def test_skewed_conversation_repair_is_independent_of_block_size(
    spark, many_partitions
):
    rng = random.Random(2)
    costs = EditCosts(rerole=2, delete=3, insert=1, truncated=1)
    rows = [(1, *row) for row in generate_turns(rng, 2000)] + [
        (1, 7, "user", "Again.")
    ] * 900
    df = make_conversations_df(
        spark, rows + [(2, *row) for row in generate_turns(rng, 6)]
    )
    single_block, multi_block = (
        repair_conversations(df, costs, size) for size in (4000, 20)
    )
    assert single_block.pieces is None and multi_block.pieces.count() == 145
    assert collect_report(multi_block) == collect_report(single_block)
    assert sorted(multi_block.turns().collect()) == sorted(
        single_block.turns().collect()
    )


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(make_conversations_df(spark, []))
    assert repairs.report().isEmpty() and repairs.turns().isEmpty()
