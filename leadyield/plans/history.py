"""Build opportunity stage history (SCD Type 2) from the opportunity change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from leadyield.operators.changes import CHANGE_ORDER_COLUMNS, is_delete
from leadyield.operators.ordered import OrderedGroups, lead, group_sum, lag, running_sum
from leadyield.plans.staging import load_opportunity_changes
from leadyield.sources.warehouse import Target, open_warehouse
from leadyield.terms import DELETE

HISTORY_TABLE = "opportunity_stage_history"
STAGE_CHANGE = "stage_change"


def build_stage_intervals(changes: DataFrame) -> DataFrame:
    """Collapse an opportunity's consecutive changes with the same stage into one row per interval.

    An interval runs from its first change to the next stage change or delete. ``next_stage`` is
    set only if the interval ended with a stage change. To handle skew, an opportunity that accounts
    for a large share of the feed is processed in blocks rather than by a single task.
    """
    state = struct(
        is_delete().alias("deleted"),
        when(~is_delete(), col("stage_name")).alias("stage"),
    )
    events = changes.select(
        "opportunity_id", *CHANGE_ORDER_COLUMNS, state.alias("state")
    ).distinct()
    is_deleted = col("state.deleted")
    transitions = (
        OrderedGroups.of(events, ["opportunity_id"], CHANGE_ORDER_COLUMNS)
        .with_columns(
            state_before=lag(col("state")),
            position=running_sum(lit(1)),
            length=group_sum(lit(1)),
        )
        .where(~col("state").eqNullSafe(col("state_before")))
        .with_columns(
            spell_no=running_sum((~is_deleted).cast("int")),
            end=lead(struct("changed_at", "position", "state")),
        )
    )
    end_position = coalesce("end.position", col("length") + 1)
    end_event = col("end")
    ended_by = when(end_event["state"]["deleted"], DELETE).when(
        end_event.isNotNull(), STAGE_CHANGE
    )
    return transitions.rows.where(~is_deleted).select(
        "opportunity_id",
        col("spell_no").cast("int"),
        col("state.stage").alias("stage_name"),
        col("changed_at").alias("valid_from"),
        col("end.changed_at").alias("valid_to"),
        (end_position - col("position")).alias("change_count"),
        ended_by.alias("ended_by"),
        col("end.state.stage").alias("next_stage"),
    )


def opportunity_stage_history(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Rebuild the history table of the intervals that each opportunity spent in each stage.

    The snapshot has only the current stage; this table supports point-in-time queries. Overwrites
    and returns ``opportunity_stage_history``, with one row per opportunity and stage interval.
    """
    intervals = build_stage_intervals(load_opportunity_changes(spark, source))
    return open_warehouse(spark, target).replace(
        HISTORY_TABLE, intervals.drop("next_stage")
    )
