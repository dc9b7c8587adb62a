"""Comparison of the fact table before and after an update, by lead or by cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from leadyield.functions.hashing import row_hash, sum_hashes
from leadyield.functions.measures import COST_TOTAL_TYPE, sum_or_zero
from leadyield.operators.changes import apply_changes, get_latest_changes
from leadyield.operators.rows import union_all
from leadyield.operators.skew import fits_broadcast
from leadyield.plans.costs import COST_COLUMNS
from leadyield.plans.fact import FACT_COLUMNS, load_inputs, build_full_fact
from leadyield.plans.staging import load_lead_changes
from leadyield.sources.scratch import materialize
from leadyield.terms import COHORT_KEYS


def compare_cohorts(
    before_df: DataFrame, after_df: DataFrame, **metrics: Column
) -> DataFrame:
    """Sum each metric by channel and month, as ``<name>_before`` and ``<name>_after``."""
    snapshots = {"before": before_df, "after": after_df}
    combined_df = union_all(
        fact_df.select(
            *COHORT_KEYS,
            *(metric.alias(f"{name}_{side}") for name, metric in metrics.items()),
        )
        for side, fact_df in snapshots.items()
    )
    metric_cols = [f"{name}_{side}" for name in metrics for side in snapshots]
    return combined_df.groupBy(*COHORT_KEYS).agg(
        *(sum_or_zero(name).alias(name) for name in metric_cols)
    )


def compare_facts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return changed lead ids, classified as ``added``, ``removed``, ``edited`` or ``recosted``.

    Each id's rows are compared by the sum of their 64-bit hashes. This needs only one shuffle of a
    few columns, and partial aggregation reduces an id's rows before it, however many there are.
    """
    non_cost_cols = [name for name in FACT_COLUMNS if name not in COST_COLUMNS]
    snapshots = {"before": before_df, "after": after_df}
    hashed_df = union_all(
        fact_df.withColumn(f"content_{side}", row_hash(non_cost_cols)).select(
            "lead_id",
            col("total_cac").alias(f"cac_{side}"),
            f"content_{side}",
            row_hash([f"content_{side}", *COST_COLUMNS]).alias(f"whole_{side}"),
        )
        for side, fact_df in snapshots.items()
    )

    def checksum_differs(prefix: str) -> Column:
        old_checksum, new_checksum = (
            sum_hashes(col(f"{prefix}_{side}")) for side in snapshots
        )
        return ~old_checksum.eqNullSafe(new_checksum)

    row_counts = {side: count(f"content_{side}") for side in snapshots}
    change_kind = (
        when(row_counts["before"] == 0, "added")
        .when(row_counts["after"] == 0, "removed")
        .when(checksum_differs("content"), "edited")
        .when(checksum_differs("whole"), "recosted")
    )
    diff_df = hashed_df.groupBy("lead_id").agg(
        change_kind.alias("change_kind"),
        *(row_counts[side].alias(f"rows_{side}") for side in snapshots),
        *(
            F.sum(f"cac_{side}").cast(COST_TOTAL_TYPE).alias(f"cac_{side}")
            for side in snapshots
        ),
    )
    return diff_df.where(col("change_kind").isNotNull())


def fact_refresh_diff(spark: SparkSession, source: str) -> DataFrame:
    """Preview how lead changes affect the fact table, separating edits from cost-only changes.

    One new lead changes the cost allocated to every other lead in its month, so a plain diff would
    obscure the actual edits. Returns one row per changed lead id and writes no warehouse tables.
    """
    leads_df, opportunities_df, spend_df = load_inputs(spark, source)
    latest_changes_df = materialize(
        get_latest_changes(load_lead_changes(spark, source), ["lead_id"])
    )
    merged_df = apply_changes(leads_df, latest_changes_df, "lead_id")
    if not fits_broadcast(latest_changes_df.select("lead_id")):
        # The fact build scans the leads several times, so avoid repeating the merge's shuffle.
        merged_df = materialize(merged_df)
    return compare_facts(
        *(
            build_full_fact(df, opportunities_df, spend_df)
            for df in (leads_df, merged_df)
        )
    )
