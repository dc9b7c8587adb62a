"""Absorption probabilities of Markov chains with weighted transitions.

States are eliminated block by block. A task computes the probability of exiting a block through
each of its states, accounting for cycles, and joins then replace transitions into the block with
transitions out of it. The iteration count depends only on the number of states. The elimination
is subtraction-free (Grassmann, Taksar and Heyman, 1985), so long cycles lose no precision and an
unreachable absorbing state has a probability of exactly 0.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    struct,
    when,
)

from leadyield.functions.measures import sum_or_zero
from leadyield.operators.rows import union_all
from leadyield.operators.skew import skew_join
from leadyield.sources.scratch import materialize

# Approximate number of states that one task eliminates at a time.
BLOCK_STATES = 500

_NEVER = -1


def compute_absorption_probabilities(
    transitions: DataFrame, ends: Mapping[str, str], block_states: int = BLOCK_STATES
) -> DataFrame:
    """Compute the probability of absorption in each of ``ends``, per ``chain`` and ``state``.

    ``transitions`` has string columns ``chain``, ``origin`` and ``destination``, and a positive
    ``weight``. Chains are independent and solved in parallel. ``ends`` maps each output column to
    its absorbing state. States with no outgoing transitions are also absorbing. The probabilities
    sum to at most 1.
    """
    transitions = materialize(transitions)
    absorbing = list(ends.values())
    states = transitions.select(
        "chain", explode(array("origin", "destination")).alias("state")
    )
    states = states.distinct()
    (max_states,) = states.groupBy("chain").count().agg(F.max("count")).first()
    num_blocks = math.ceil((max_states or 0) / block_states)

    def to_node(name: str) -> Column:
        block = when(col(name).isin(absorbing), _NEVER).otherwise(
            pmod(F.hash(name), num_blocks)
        )
        return _node(col(name), block).alias(name)

    steps = transitions.where(~col("origin").isin(absorbing))
    steps = steps.select(
        to_node("origin"), to_node("destination"), col("weight").cast("double")
    )
    for block in range(num_blocks):
        steps = _eliminate_block(steps, block)

    reached = steps.selectExpr(
        "origin.chain", "origin.state", "destination.state AS at", "weight"
    )
    self_loops = states.withColumns({"at": col("state"), "weight": lit(1.0)})
    probabilities, remaining = [], lit(1.0)
    for name, end in ends.items():
        probability = least(
            sum_or_zero(when(col("at") == end, col("weight"))), remaining
        )
        probabilities.append(probability.alias(name))
        remaining -= probability
    return (
        union_all([reached, self_loops]).groupBy("chain", "state").agg(*probabilities)
    )


def _node(state: Column, block: Column) -> Column:
    return struct("chain", state.alias("state"), block.alias("block"))


def _eliminate_block(steps: DataFrame, block: int) -> DataFrame:
    """Bypass the block's non-absorbing states while preserving absorption probabilities."""
    from_block = col("origin.block") == block
    exits = steps.where(from_block & (col("destination.block") != block))
    solved = materialize(
        _compose_transitions(
            _compute_exit_probabilities(steps.where(from_block), block), exits
        )
    )
    others = steps.where(~from_block)
    return (
        solved
        if others.isEmpty()
        else materialize(solved.union(_compose_transitions(others, solved)))
    )


def _compose_transitions(steps: DataFrame, next_steps: DataFrame) -> DataFrame:
    """Compose each transition with the ``next_steps`` from its destination, if there are any."""
    next_steps = next_steps.toDF("destination", "beyond", "factor")
    joined = skew_join(steps, next_steps, "destination", "left")
    weight = F.sum(col("weight") * coalesce("factor", lit(1.0))).alias("weight")
    destination = coalesce("beyond", "destination").alias("destination")
    return joined.groupBy("origin", destination).agg(weight)


def _compute_exit_probabilities(steps: DataFrame, block: int) -> DataFrame:
    """Compute each state's probability of leaving the block through each exit state.

    Probabilities are divided by the exit state's total weight out of the block. Walks that never
    leave the block transition to the null state.
    """

    def solve_block(pdf: pd.DataFrame) -> pd.DataFrame:
        codes, states = pd.factorize(
            pd.concat([pdf["origin"], pdf["destination"]]), sort=True
        )
        num_states, (origins, targets) = len(states), np.split(codes, 2)
        # One column per state, one per exit through a state, and one for walks that never exit.
        matrix = np.zeros((num_states, 2 * num_states + 1))
        matrix[origins, np.where(targets < 0, num_states + origins, targets)] = pdf[
            "weight"
        ]
        exit_weights = np.append(matrix[:, num_states:].diagonal(), 1.0)
        for state in range(num_states):
            matrix[state, state] = 0
            matrix[state, -1] += not matrix[state].any()
            matrix[state] /= matrix[state].sum()
            predecessors = np.flatnonzero(matrix[:, state])
            matrix[predecessors] += np.outer(matrix[predecessors, state], matrix[state])
            matrix[predecessors, state] = 0
        starts, exits = np.nonzero(matrix[:, num_states:])
        columns = {
            "origin": states[starts],
            "destination": np.append(states, None)[exits],
            "weight": matrix[starts, num_states + exits] / exit_weights[exits],
        }
        return pd.DataFrame(columns).assign(chain=pdf["chain"].iloc[0])

    in_block_destination = when(
        col("destination.block") == block, col("destination.state")
    )
    endpoints = (
        _node(col(name), lit(block)).alias(name) for name in ("origin", "destination")
    )
    return (
        steps.groupBy("origin.chain", "origin.state", in_block_destination)
        .agg(F.sum("weight"))
        .toDF("chain", "origin", "destination", "weight")
        .groupBy("chain")
        .applyInPandas(
            solve_block,
            "origin string, destination string, weight double, chain string",
        )
        .select(*endpoints, "weight")
    )
