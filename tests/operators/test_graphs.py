"""Tests for Markov chain absorption probabilities."""

from itertools import pairwise
from random import Random

import pytest

from leadyield.operators import markov
from leadyield.operators.markov import compute_absorption_probabilities
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

ABSORBING_STATES = {"win": "won", "loss": "lost"}


def compute_probabilities(spark, transitions, **options):
    transitions_df = create_df(
        spark, "origin string, destination string, weight long", transitions
    )
    return compute_absorption_probabilities(
        transitions_df.selectExpr("'' AS chain", "*"), ABSORBING_STATES, **options
    ).drop("chain")


def test_symmetric_walk_win_probability_is_proportional_to_position(spark):
    states = ["lost", "a", "b", "c", "won"]
    transitions = [
        (*edge, 1) for path in (states, states[::-1]) for edge in pairwise(path)
    ]
    assert_same_rows(
        compute_probabilities(spark, transitions),
        [(s, n / 4, 1 - n / 4) for n, s in enumerate(states)],
    )


@pytest.mark.parametrize("block_states", [500, 2])
def test_dead_ends_and_closed_loops_have_zero_absorption_probability(
    spark, block_states
):
    transitions = [
        ("open", "won", 2000),
        ("open", "dead end", 1000),
        ("open", "loop", 1000),
    ]
    transitions += [("open", "open", 1), ("loop", "loop", 5), ("won", "lost", 9)]
    zero_probability_rows = [("dead end", 0, 0), ("loop", 0, 0)]
    result_df = compute_probabilities(spark, transitions, block_states=block_states)
    assert_same_rows(
        result_df,
        [("open", 0.5, 0), ("won", 1, 0), ("lost", 0, 1), *zero_probability_rows],
    )


def test_cycle_with_tiny_exit_probability_is_eventually_absorbed(spark):
    transitions = [("a", "b", 10**15), ("b", "a", 99), ("a", "won", 1)]
    assert sorted(compute_probabilities(spark, transitions).collect()) == [
        ("a", 1, 0),
        ("b", 1, 0),
        ("won", 1, 0),
    ]


def test_long_cyclic_chain_is_solved_in_few_passes(spark, monkeypatch):
    calls = []
    original_materialize = markov.materialize
    monkeypatch.setattr(
        markov, "materialize", lambda df: calls.append(1) or original_materialize(df)
    )
    states = ["lost", *map(str, range(1199)), "won"]
    transitions = [
        (*edge, 1) for path in (states, states[::-1]) for edge in pairwise(path)
    ]
    expected = [(state, n / 1200, 1 - n / 1200) for n, state in enumerate(states)]
    assert_same_rows(compute_probabilities(spark, transitions), expected)
    assert len(calls) < 10
