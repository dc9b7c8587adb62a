"""Channel and segment comparisons that account for mix effects and sampling noise.

Spark aggregates the fact table to fixed-size sufficient statistics, which NumPy then processes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from leadyield.functions import measures
from leadyield.functions.measures import net_return_rate, won_value
from leadyield.operators.rows import repeat_rows, create_local_df
from leadyield.plans.fact import load_fact, load_outcomes
from leadyield.plans.leads import SEGMENT_COLUMNS
from leadyield.terms import INBOUND, REPORT_PERIOD, Period

# One-hot features of the win model. Omitted labels are the reference categories.
WIN_MODEL_TERMS = (
    ("sales_channel", INBOUND),
    ("location_count_segment", "1-5"),
    ("location_count_segment", "5-20"),
    ("location_count_segment", "20-100"),
    ("location_count_segment", "100+"),
    ("marketplaces_segment", ">1"),
    ("marketplaces_segment", "None"),
    ("online_ordering_segment", ">1"),
    ("online_ordering_segment", "None"),
)

BOOTSTRAP_BUCKETS = 1024
BOOTSTRAP_SAMPLES = 5000


def aggregate_segment_mix(outcomes: DataFrame) -> pd.DataFrame:
    """Collect lead and win counts per channel and segment combination (at most 2 x 5 x 3 x 3 rows)."""
    group_cols = ["sales_channel", *SEGMENT_COLUMNS]
    counts = outcomes.groupBy(*group_cols).agg(
        measures.lead_count(), measures.won_count()
    )
    return counts.toArrow().to_pandas().sort_values(group_cols, ignore_index=True)


def compute_raked_win_rates(outcomes: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each channel's win rate after raking its rows to the overall segment distribution.

    ``effective_leads`` is the effective sample size: the equivalent number of unweighted leads.
    """
    cells = aggregate_segment_mix(outcomes)
    lead_counts = cells.lead_count
    weight = pd.Series(1.0, index=cells.index)
    for _ in range(iterations):
        for segment in (cells[name] for name in SEGMENT_COLUMNS):
            target_marginal = lead_counts.groupby(segment).transform("sum")
            current_marginal = (
                (weight * lead_counts)
                .groupby([cells.sales_channel, segment])
                .transform("sum")
            )
            weight *= target_marginal / current_marginal
    weighted_leads = weight * lead_counts
    totals = (
        cells.assign(
            mass=weighted_leads,
            won_mass=weight * cells.won_count,
            square=weight * weighted_leads,
        )
        .groupby("sales_channel", as_index=False)
        .sum(numeric_only=True)
    )
    return create_local_df(
        outcomes.sparkSession,
        {
            "sales_channel": totals.sales_channel,
            "lead_count": totals.lead_count,
            "raw_won_rate": 100 * totals.won_count / totals.lead_count,
            "balanced_won_rate": 100 * totals.won_mass / totals.mass,
            "effective_leads": totals.mass**2 / totals.square,
        },
        "sales_channel string, lead_count long, raw_won_rate double, balanced_won_rate double, "
        "effective_leads double",
    )


def balanced_channel_win_rate(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compare channel win rates after adjusting for restaurant segment mix.

    A channel can look better just because its leads are easier to win. Returns one row per channel,
    with its raw and balanced win rates.
    """
    return compute_raked_win_rates(load_outcomes(spark, source, period))


def estimate_odds_ratios(outcomes: DataFrame) -> DataFrame:
    """Estimate the win odds ratio of each model term using L2-regularized logistic regression."""
    cells = aggregate_segment_mix(outcomes)
    features = {"intercept": np.ones(len(cells))}
    features |= {
        f"{column}={label}": cells[column] == label for column, label in WIN_MODEL_TERMS
    }
    design = np.column_stack(list(features.values()))
    trials = cells.lead_count.to_numpy()
    wins = cells.won_count.to_numpy()
    return create_local_df(
        outcomes.sparkSession,
        {
            "term": list(features),
            "row_count": trials @ design.astype(np.int64),
            "odds_ratio": np.exp(_fit_logistic(design, trials, wins)),
        },
        "term string, row_count long, odds_ratio double",
    )


def win_drivers(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Estimate how channel, size and tool usage each affect win odds, controlling for the others.

    Returns one odds ratio per feature, relative to an outbound lead with one location, one
    marketplace and one ordering tool.
    """
    return estimate_odds_ratios(load_outcomes(spark, source, period))


def bootstrap_return_rates(fact: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's net return rate with a 95% bootstrap confidence interval.

    Each group's rows are hashed into a fixed number of buckets, and the bucket sums are resampled.
    This has the same variance as resampling rows, at a cost independent of the row count
    (Chamandy et al., "Estimating uncertainty for massive data streams", 2012).

    The hash covers a row's values and its index among duplicates, so duplicates are bucketed
    independently and the result does not depend on input order or partitioning.
    """
    value = coalesce(won_value(), lit(0)).alias("value")
    bucket = pmod(xxhash64("value", "total_cac", "copy_no"), lit(BOOTSTRAP_BUCKETS))
    bucket_sums = array(
        *(col(c).cast("double") for c in ("bucket", "total_ltv", "total_cac"))
    )
    bounds = when(col("total_cac") != 0, _bootstrap_interval(col("buckets")))
    return (
        repeat_rows(fact.groupBy(*group_cols, value, "total_cac").count(), "count")
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(
            measures.lead_count(),
            F.sum("value").alias("total_ltv"),
            measures.total_cac(),
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("lead_count", "total_ltv", "total_cac")
            ),
            sort_array(collect_list(bucket_sums)).alias("buckets"),
        )
        .withColumns({"net_return_rate": net_return_rate(), "ends": bounds})
        .withColumns({"rate_low": col("ends")[0], "rate_high": col("ends")[1]})
        .select(*group_cols, "lead_count", "net_return_rate", "rate_low", "rate_high")
    )


def return_rate_intervals(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute a 95% confidence interval for the return rate of each channel and size band.

    A few large wins can dominate a small segment. When two intervals overlap substantially, the
    difference in rates does not justify reallocating budget.
    """
    group_cols = ["sales_channel", "location_count_segment"]
    return bootstrap_return_rates(load_fact(spark, source, period), group_cols)


def _bootstrap_interval(buckets: Column) -> Column:
    """Bootstrap a 95% percentile interval for the return rate from an array of [bucket, value, cost]."""

    def compute_bounds(sums: np.ndarray) -> list[float] | None:
        _, value, cost = np.stack(sums).T
        sample_indices = np.random.default_rng(0).integers(
            len(sums), size=(BOOTSTRAP_SAMPLES, len(sums))
        )
        values = value[sample_indices].sum(axis=1)
        costs = cost[sample_indices].sum(axis=1)
        rates = 100 * (values[costs != 0] / costs[costs != 0] - 1)
        return np.percentile(rates, [2.5, 97.5]).tolist() if len(rates) else None

    @pandas_udf("array<double>")
    def interval(groups: pd.Series) -> pd.Series:
        return groups.map(compute_bounds)

    return interval(buckets)


def _fit_logistic(
    design: np.ndarray, trials: np.ndarray, wins: np.ndarray
) -> np.ndarray:
    """Minimize total log loss plus half the coefficients' squared L2 norm, using damped Newton steps."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(500):
        win_prob = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (trials * win_prob - wins) + coefficients
        hessian = (design.T * (trials * win_prob * (1 - win_prob))) @ design + np.eye(
            len(gradient)
        )
        step = np.linalg.solve(hessian, gradient)
        # Capping the change in any log-odds at 1 guarantees that a Newton step reduces the loss.
        coefficients -= step / np.abs(design @ step).max(initial=1)
        if np.abs(step).max() < 1e-12:
            break
    return coefficients
