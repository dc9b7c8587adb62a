"""Two stricter methods of allocating spend to leads: in whole cents, and by days worked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    struct,
    when,
)

from leadyield.functions.calendar import day_of, month_index
from leadyield.operators.ordered import OrderedGroups, running_sum
from leadyield.operators.rows import explode_variants, repeat_rows, union_all
from leadyield.plans.leads import load_attributed_leads
from leadyield.plans.spend import COST_LINES, cost_line_channel, load_spend
from leadyield.plans.staging import SALARIES
from leadyield.sources.scratch import materialize

# A cost pool is the spend for one cost line in one month. Month labels span a century, so a table
# with one row per pool has at most 3,600 rows and is safe to broadcast.
_POOL_KEYS = ["sourced_month", "cost_line"]


def allocate_in_cents(leads: DataFrame, spend: DataFrame) -> DataFrame:
    """Allocate spend to attributed leads in whole cents using the largest-remainder method.

    Each allocation is rounded down. The remaining cents go one each to the top rows, ordered by
    remainder descending, then weight descending, then ``lead_id`` with nulls last.

    To avoid ranking every row, the job finds each pool's cutoff for an extra cent, first by weight
    and then by id, and compares each row's sort key with that cutoff.
    """
    weights = _build_allocation_weights(leads)
    cutoffs = materialize(
        _cutoff_ids(weights, materialize(_cutoff_weights(weights, spend)))
    )
    sort_key = _allocation_sort_key("weight", "lead_id")
    cutoff_key = _allocation_sort_key("cut_weight", "cut_id")
    is_at_cutoff = (col("weight") == col("cut_weight")) & col("lead_id").eqNullSafe(
        col("cut_id")
    )
    non_cutoff_rows = (
        weights.join(broadcast(cutoffs), _POOL_KEYS)
        .where(~is_at_cutoff)
        .withColumn("gets_cent", sort_key < cutoff_key)
    )
    # Rows at the cutoff are identical but only some get a cent, so regenerate them from a count.
    cutoff_rows = repeat_rows(cutoffs, "copies").withColumns(
        {
            "lead_id": col("cut_id"),
            "weight": col("cut_weight"),
            "gets_cent": col("copy_no") <= col("spare"),
        }
    )
    cents = _whole_cents("weight") + col("gets_cent").cast("int")
    amount = (cents / 100).cast("decimal(38,2)").alias("amount")
    columns = ["lead_id", *_POOL_KEYS, "weight", amount]
    return union_all([non_cutoff_rows.select(*columns), cutoff_rows.select(*columns)])


def allocate_to_the_cent(spark: SparkSession, source: str) -> DataFrame:
    """Allocate monthly spend to leads in whole cents that reconcile exactly with the ledger.

    Allocations in the fact table have six decimal places, which finance cannot book. Returns one
    row per lead and applicable cost line.
    """
    return allocate_in_cents(
        load_attributed_leads(spark, source), load_spend(spark, source)
    )


def months_worked(leads: DataFrame) -> DataFrame:
    """Return one row per active lead and month worked, with that month's ``weight``.

    A lead is worked from its sourced date through its last activity, and its activity score is
    prorated evenly over those days.
    """
    start_date = col("sourced_date")
    end_date = col("last_day")
    month = col("work_month")
    days_worked = (
        datediff(least(end_date, last_day(month)), greatest(start_date, month)) + 1
    )
    weight = (
        col("activity_score").cast("double")
        * days_worked
        / (datediff(end_date, start_date) + 1)
    )
    month_offsets = sequence(lit(0), month_index(end_date) - month_index(start_date))
    return (
        leads.where(start_date.isNotNull() & (col("activity_score") > 0))
        .withColumn("last_day", greatest(start_date, day_of("last_sales_activity_ts")))
        .withColumn("age", explode(month_offsets))
        .withColumn("work_month", add_months("sourced_month", col("age")))
        .select(
            "lead_id",
            "sales_channel",
            "sourced_date",
            "work_month",
            days_worked.alias("days_worked"),
            weight.alias("weight"),
        )
    )


def allocate_by_days_worked(leads: DataFrame, salaries: DataFrame) -> DataFrame:
    """Allocate each team's monthly salaries to the leads it worked that month, without rounding."""
    join_keys = ["sales_channel", "work_month"]
    lead_months = months_worked(leads)
    salary_spend = salaries.select(cost_line_channel(), "month", "amount").toDF(
        *join_keys, "amount"
    )
    # Only months with salary spend are kept, so the broadcast has at most one row per cost pool.
    rates = (
        union_all([lead_months.select(*join_keys, "weight"), salary_spend])
        .groupBy(*join_keys)
        .agg((F.sum("amount").cast("double") / F.sum("weight")).alias("rate"))
        .where(col("rate").isNotNull())
    )
    salary_cac = coalesce(col("rate") * col("weight"), lit(0.0)).alias("salary_cac")
    return lead_months.join(broadcast(rates), join_keys, "left").select(
        *lead_months.columns, salary_cac
    )


def allocate_salary_by_days_worked(spark: SparkSession, source: str) -> DataFrame:
    """Allocate salaries to leads in every month they were worked, not just the first.

    The standard rule charges a month's new leads for work done on older ones. Returns one row per
    lead and month worked.
    """
    spend = load_spend(spark, source, [SALARIES])
    return allocate_by_days_worked(load_attributed_leads(spark, source), spend)


def _build_allocation_weights(leads: DataFrame) -> DataFrame:
    """Return one row per lead and cost line in which the lead has a positive weight."""
    variants = (
        {
            "cost_line": lit(cost_line.name),
            "weight": when(
                cost_line.carriers, col(cost_line.weight) if cost_line.weight else 1
            ).cast("long"),
        }
        for cost_line in COST_LINES
    )
    return leads.select("lead_id", "sourced_month", explode_variants(variants)).where(
        col("weight") > 0
    )


def _cutoff_weights(weights: DataFrame, spend: DataFrame) -> DataFrame:
    """Find each pool's cutoff weight and the cents remaining for rows of that weight (``spare``).

    Rows with equal weights have equal remainders, so the windows process one row per weight. There
    are fewer than sqrt(2W) distinct positive weights when their sum is at most W.
    """
    pools = spend.groupBy(col("month").alias("sourced_month"), "cost_line").agg(
        (F.sum("amount") * 100).cast("decimal(30,0)").alias("cents")
    )
    row_count = col("count")
    pool_window = Window.partitionBy(*_POOL_KEYS)
    ordered_window = pool_window.orderBy(_remainder("weight").desc(), desc("weight"))
    remaining_cents = col("cents") - F.sum(_whole_cents("weight") * row_count).over(
        pool_window
    )
    return (
        weights.groupBy(*_POOL_KEYS, "weight")
        .count()
        .join(broadcast(pools.where(col("cents").isNotNull())), _POOL_KEYS)
        .withColumn("pool_weight", F.sum(col("weight") * row_count).over(pool_window))
        .withColumn(
            "spare",
            (
                remaining_cents - (F.sum(row_count).over(ordered_window) - row_count)
            ).cast("long"),
        )
        .where((col("spare") >= 0) & (col("spare") < row_count))
        .select(
            *_POOL_KEYS,
            "cents",
            "pool_weight",
            col("weight").alias("cut_weight"),
            "spare",
        )
    )


def _cutoff_ids(weights: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Find each pool's cutoff lead id, its row count (``copies``) and cents left (``spare``)."""
    tied = (
        weights.join(broadcast(cutoffs), _POOL_KEYS)
        .where(col("weight") == col("cut_weight"))
        .groupBy(*_POOL_KEYS, col("lead_id").alias("cut_id"))
        .agg(count("*").alias("copies"))
        .withColumn("no_id", col("cut_id").isNull())
    )
    row_count = col("copies")
    ordered_ties = OrderedGroups.of(tied, _POOL_KEYS, ["no_id", "cut_id"])
    return (
        ordered_ties.with_columns(served=running_sum(row_count))
        .rows.join(broadcast(cutoffs), _POOL_KEYS)
        .withColumn("spare", col("spare") - (col("served") - row_count))
        .where((col("spare") >= 0) & (col("spare") < row_count))
        .drop("no_id", "served")
    )


def _remainder(weight_column: str) -> Column:
    return (col("cents") * col(weight_column)) % col("pool_weight")


def _whole_cents(weight_column: str) -> Column:
    numerator = col("cents") * col(weight_column) - _remainder(weight_column)
    return (numerator / col("pool_weight")).cast("decimal(30,0)")


def _allocation_sort_key(weight_column: str, id_column: str) -> Column:
    return struct(
        (-_remainder(weight_column)).alias("remainder"),
        (-col(weight_column)).alias("weight"),
        col(id_column).isNull().alias("no_id"),
        col(id_column).alias("lead_id"),
    )
