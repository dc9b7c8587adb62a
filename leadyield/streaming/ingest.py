"""Streaming ingestion jobs that clean incoming rows and append them exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from leadyield.functions.hashing import row_digest
from leadyield.operators.skew import salt_bucket
from leadyield.plans.bridges import BRIDGES, BridgeTable
from leadyield.plans.leads import with_attribution, with_segments
from leadyield.plans.loading import load_lines
from leadyield.plans.staging import (
    LEADS,
    OPPORTUNITIES,
    clean_leads,
    clean_opportunities,
)
from leadyield.session import run_concurrently
from leadyield.sources.exports import OUTCOMES, is_rejected, validate_lines
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse
from leadyield.streaming.job import LARGE_STATE_SETTINGS, StreamJob

LOAD_LOG_TABLE = "export_load_log"
OUTCOMES_TABLE = "lead_outcomes"

# A stream's hot keys are not known in advance, so any key's state may span this many salt buckets.
# A key has state only in the buckets its rows are assigned to, so unused buckets cost nothing.
STATE_SALT_BUCKETS = 4096


def lead_staging_job(warehouse: Warehouse) -> StreamJob:
    """Build the job that appends incoming leads to the staged table and its three bridge tables."""
    tables = tuple(table.name for table in (LEADS, *BRIDGES))
    return StreamJob(
        "lead_staging",
        warehouse,
        ("leads",),
        clean_leads,
        _append_leads,
        own_tables=tables,
    )


def stream_stage_leads(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Stream leads into the staged table and its bridge tables, and return the staged table.

    All four tables match the output of a full refresh, without having to wait for one. Fails if
    another job has already written any of them to the target.
    """
    warehouse = open_warehouse(spark, target)
    lead_staging_job(warehouse).backfill(source)
    return warehouse.read(LEADS.name)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how far apart they arrive.

    The state store holds row hashes rather than full rows. Rows are first deduplicated within
    salt buckets, so that a heavily duplicated row does not overload a single task.
    """
    dedup_columns = {
        "_digest": row_digest(df.columns),
        "_slice": salt_bucket(STATE_SALT_BUCKETS),
    }
    partially_deduped_df = df.withColumns(dedup_columns).dropDuplicates(
        list(dedup_columns)
    )
    return partially_deduped_df.dropDuplicates(["_digest"]).drop(*dedup_columns)


def opportunity_staging_job(warehouse: Warehouse) -> StreamJob:
    """Build the job that appends opportunities to the staged table, dropping exact duplicates."""
    return StreamJob(
        "opportunity_staging",
        warehouse,
        ("opportunities",),
        lambda raw_df: deduplicate_stream(clean_opportunities(raw_df)),
        _append_opportunities,
        settings=LARGE_STATE_SETTINGS,
        own_tables=(OPPORTUNITIES.name,),
    )


def stream_stage_opportunities(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Stream opportunities into the staged table and return it.

    Exact duplicates are dropped no matter how late they arrive. Fails if another job has already
    written the table to the target.
    """
    warehouse = open_warehouse(spark, target)
    opportunity_staging_job(warehouse).backfill(source)
    return warehouse.read(OPPORTUNITIES.name)


def salted_stream_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, salt_column: str
) -> DataFrame:
    """Inner join two streams, using salting to handle hot keys in ``skewed_df``.

    A plain join would keep all rows for a key in one task's state. Here the rows are buffered by
    key and salt, and lookup rows are replicated only to the salt buckets that contain their key.
    ``skewed_df`` is read twice, so the salt must be deterministic.
    """
    has_key = col(join_key).isNotNull()
    keyed_df = skewed_df.where(has_key)
    salted_lookup_df = (
        keyed_df.select(join_key, salt_column)
        .distinct()
        .join(lookup_df.where(has_key), join_key)
    )
    return keyed_df.join(salted_lookup_df, [join_key, salt_column]).drop(salt_column)


def pair_outcomes(raw_leads: DataFrame, raw_opportunities: DataFrame) -> DataFrame:
    """Join a file stream of leads to a stream of opportunities, regardless of arrival order."""
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    salted_leads = raw_leads.withColumn(
        "slice", pmod(position_hash, lit(STATE_SALT_BUCKETS))
    )
    lead_columns = ["sales_channel", "sourced_month", "annual_account_value"]
    leads = with_segments(with_attribution(clean_leads(salted_leads))).select(
        "lead_id",
        col("converted_opportunity_id").alias("opportunity_id"),
        *lead_columns,
        "slice",
    )
    outcome_columns = ["stage_name", "account_id", "close_date"]
    opportunities = deduplicate_stream(clean_opportunities(raw_opportunities)).select(
        "opportunity_id", *outcome_columns
    )
    joined_df = salted_stream_join(leads, opportunities, "opportunity_id", "slice")
    return joined_df.select(
        "lead_id", "opportunity_id", *lead_columns, *outcome_columns
    )


def lead_outcomes_job(warehouse: Warehouse) -> StreamJob:
    """Build the job that appends each converted lead with its opportunity once both arrive."""
    return StreamJob(
        "lead_outcomes",
        warehouse,
        ("leads", "opportunities"),
        pair_outcomes,
        _append_outcomes,
        settings=LARGE_STATE_SETTINGS,
    )


def stream_lead_outcomes(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Join the lead and opportunity streams, so a win is visible as soon as both sides arrive.

    Returns ``lead_outcomes``, with one row per converted lead and opportunity version.
    """
    warehouse = open_warehouse(spark, target)
    lead_outcomes_job(warehouse).backfill(source)
    return warehouse.read(OUTCOMES_TABLE)


def export_loading_job(warehouse: Warehouse) -> StreamJob:
    """Build the job that loads export lines, quarantines invalid ones and logs per-file counts."""
    tables = ("lead_export_lines",)
    return StreamJob(
        "export_loading", warehouse, tables, lambda lines: lines, _load_lines
    )


def stream_lead_exports(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Load lead exports as a stream and return each file's line counts by outcome.

    The load log also records each file's first rejected line, to help debug a failed export.
    Lines already in the target are not written again, regardless of which job loaded them.
    """
    warehouse = open_warehouse(spark, target)
    export_loading_job(warehouse).backfill(source)
    return warehouse.read(LOAD_LOG_TABLE)


def _append_leads(warehouse: Warehouse, leads: DataFrame, batch: str) -> None:
    staged_df = warehouse.append(LEADS.name, leads, batch=batch, key=LEADS.key)

    def append_to_bridge(bridge: BridgeTable) -> None:
        warehouse.append(
            bridge.name, bridge.build(staged_df), batch=batch, key=bridge.key
        )

    run_concurrently(
        warehouse.spark, (partial(append_to_bridge, bridge) for bridge in BRIDGES)
    )


def _append_opportunities(
    warehouse: Warehouse, opportunities: DataFrame, batch: str
) -> None:
    warehouse.append(
        OPPORTUNITIES.name, opportunities, batch=batch, key=OPPORTUNITIES.key
    )


def _append_outcomes(warehouse: Warehouse, pairs: DataFrame, batch: str) -> None:
    warehouse.append(OUTCOMES_TABLE, pairs, batch=batch)


def _load_lines(warehouse: Warehouse, lines: DataFrame, batch: str) -> None:
    update_log = partial(_update_load_log, warehouse, validate_lines(lines), batch)
    run_concurrently(
        warehouse.spark, [partial(load_lines, warehouse, lines), update_log]
    )


def _update_load_log(warehouse: Warehouse, judged: DataFrame, batch: str) -> None:
    if warehouse.has_tag(LOAD_LOG_TABLE, batch):
        return
    count_conditions = {"line_count": lit(True)} | {
        f"{o}_count": col("outcome") == o for o in OUTCOMES
    }
    entries_df = judged.select(
        "file_name",
        *(
            condition.cast("long").alias(name)
            for name, condition in count_conditions.items()
        ),
        when(is_rejected(), col("line_id")).alias("first_bad_line_id"),
    )
    if warehouse.version(LOAD_LOG_TABLE):
        entries_df = entries_df.unionByName(warehouse.read(LOAD_LOG_TABLE))
    load_log_df = entries_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.min("first_bad_line_id").alias("first_bad_line_id"),
    )
    warehouse.replace(LOAD_LOG_TABLE, load_log_df, key="file_name", tag=batch)
