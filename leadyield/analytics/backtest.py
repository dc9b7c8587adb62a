"""Backtest of the deal forecast: monthly point-in-time predictions against actual outcomes.

Late-arriving changes rewrite a deal's history, so the transitions known at one cutoff are not
always a prefix of those known at the next. However, the known history only changes in the few
months in which a change to the deal was published. Each history version (``edition``) is sorted
once, and only the counts are replicated for every cutoff at which that version was current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)

from leadyield.analytics.forecast import compute_close_probabilities
from leadyield.functions.calendar import day_of
from leadyield.functions.measures import is_closed, is_won, sum_or_zero
from leadyield.operators.changes import CHANGE_ORDER_COLUMNS, change_sort_key, is_delete
from leadyield.operators.ordered import OrderedGroups, lead
from leadyield.operators.skew import skew_join
from leadyield.plans.staging import load_opportunity_changes
from leadyield.sources.scratch import materialize

_KEY = "opportunity_id"
_OPEN = "still_open"
_OUTCOMES = ("won", "lost", "deleted", _OPEN)


def count_transitions_as_of_cutoff(changes: DataFrame) -> DataFrame:
    """Count the changes known at each ``cutoff_date`` by ``stage`` and next stage or outcome.

    ``next_stage`` is the stage of the following change. If a deal's latest known change left it
    open, that change has the deal's final ``outcome`` instead. Deletes have a null stage.
    """
    status = (
        when(is_delete(), "deleted").when(is_won(), "won").when(is_closed(), "lost")
    )
    events = materialize(
        changes.select(
            _KEY,
            *CHANGE_ORDER_COLUMNS,
            when(~is_delete(), col("stage_name")).alias("stage"),
            status.otherwise(_OPEN).alias("status"),
            trunc(day_of("published_at"), "month").alias("published"),
        ).distinct()
    )
    deals = events.groupBy(_KEY).agg(
        sort_array(collect_set("published")).alias("months"),
        max_by("status", change_sort_key()).alias("outcome"),
    )
    history_versions = (
        skew_join(events, deals, _KEY, unique_right=True)
        .select("*", posexplode("months").alias("place", "edition"))
        .where(col("published") <= col("edition"))
        .withColumn("next_edition", get("months", col("place") + 1))
        .drop("months", "place", "published")
    )
    ordered = OrderedGroups.of(
        history_versions, [_KEY, "edition"], CHANGE_ORDER_COLUMNS
    )
    is_latest_and_open = col("next").isNull() & (col("status") == _OPEN)
    cutoff = col("cutoff_date")
    cutoffs = events.agg(collect_set("published")).scalar()
    return (
        ordered.with_columns(next=lead(struct("stage")))
        .rows.withColumn("outcome", when(is_latest_and_open, col("outcome")))
        .withColumn("next_stage", col("next.stage"))
        .groupBy("edition", "next_edition", "stage", "next_stage", "outcome")
        .count()
        .withColumn("cutoffs", cutoffs)
        .withColumn("cutoff_date", explode("cutoffs"))
        .where((col("edition") < cutoff) & (cutoff <= coalesce("next_edition", cutoff)))
        .select("cutoff_date", "stage", "next_stage", "outcome", "count")
    )


def backtest_deal_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Compare point-in-time win forecasts at the start of each month with actual deal outcomes.

    Returns one row per cutoff and stage, with the open deal count, expected wins, and the number
    of those deals since won, lost or deleted. Changes published later never affect a forecast.
    """
    change_counts = materialize(
        count_transitions_as_of_cutoff(load_opportunity_changes(spark, source))
    )
    chain_key = unix_date("cutoff_date").cast("string")
    count = col("count")
    transitions = change_counts.where(col("stage") != col("next_stage")).selectExpr(
        "cutoff_date",
        "stage AS from_stage",
        "next_stage AS to_stage",
        "count AS move_count",
    )
    outcome_counts = [
        sum_or_zero(when(col("outcome") == outcome, count)).alias(f"{outcome}_deals")
        for outcome in _OUTCOMES
    ]
    win_prob = coalesce("win_probability", lit(0.0))
    return (
        change_counts.where(col("outcome").isNotNull())
        .groupBy(
            "cutoff_date", chain_key.alias("chain"), col("stage").alias("stage_name")
        )
        .agg(F.sum(count).alias("open_deals"), *outcome_counts)
        .join(
            compute_close_probabilities(transitions, chain_key),
            ["chain", "stage_name"],
            "left",
        )
        .select(
            "cutoff_date",
            "stage_name",
            "open_deals",
            win_prob.alias("win_probability"),
            (col("open_deals") * win_prob).alias("expected_wins"),
            *(f"{outcome}_deals" for outcome in _OUTCOMES),
        )
    )
