"""Registry of all jobs, grouped by purpose.

A job is a function that takes a Spark session and a source and returns a DataFrame. Jobs that
persist output also take a ``target``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from leadyield.analytics import (
    accounts,
    audiences,
    backtest,
    cohorts,
    comparisons,
    durations,
    effort,
    forecast,
    losses,
    returns,
    sketches,
    stages,
    touches,
    trends,
)
from leadyield.learning import clusters, imputation, notes, propensity, topics
from leadyield.plans import (
    bridges,
    conflicts,
    costs,
    currency,
    diffs,
    fact,
    history,
    incremental,
    leads,
    ledger,
    loading,
    merges,
    refresh,
    rehearsals,
    reports,
    restatement,
    staging,
    update,
)
from leadyield.quality import corrections, feeds, integrity, reconciliation, values
from leadyield.streaming import ingest, live_funnel, stalled, totals
from leadyield.streaming.job import StreamJob

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Building the mart": (
        refresh.refresh_mart,
        refresh.finish_refresh,
        staging.stage_leads,
        staging.stage_opportunities,
        staging.stage_advertising,
        staging.stage_salaries,
        bridges.lead_cuisines,
        bridges.lead_marketplaces,
        bridges.lead_online_ordering,
        fact.lead_opportunity_fact,
        history.opportunity_stage_history,
        loading.load_lead_exports,
    ),
    "Keeping it current": (
        update.apply_feeds,
        update.update_mart,
        merges.merge_lead_changes,
        merges.merge_opportunity_changes,
        incremental.refresh_changed_months,
        incremental.refresh_changed_deals,
        incremental.admit_exported_leads,
        incremental.sync_lead_bridges,
        diffs.fact_refresh_diff,
        restatement.restate_expenses,
        conflicts.resolve_lead_conflicts,
        conflicts.resolve_opportunity_conflicts,
        rehearsals.resume_refresh,
        rehearsals.views_after_refresh,
    ),
    "Attribution and cost": (
        leads.attribute_leads,
        leads.segment_leads,
        costs.allocate_advertising,
        costs.allocate_inbound_salary,
        costs.allocate_outbound_salary,
        ledger.allocate_to_the_cent,
        ledger.allocate_salary_by_days_worked,
        currency.convert_spend_currency,
        touches.touch_attribution,
    ),
    "Reports": (
        reports.channel_return,
        reports.location_count_return,
        reports.marketplaces_count_return,
        reports.online_ordering_return,
        reports.monthly_return,
        reports.referral_source_return,
        reports.outbound_return,
        reports.funnel_cells,
        reports.funnel_rates,
        reports.segment_return,
        reports.return_cube,
    ),
    "Data quality": (
        values.validate_sources,
        values.quarantine_bad_values,
        integrity.audit_primary_keys,
        integrity.fact_duplicate_leads,
        integrity.link_integrity_audit,
        integrity.timeline_audit,
        reconciliation.spend_reconciliation,
        reconciliation.report_coverage,
        feeds.feed_freshness,
        feeds.snapshot_feed_drift,
        corrections.corrected_channel_return,
        corrections.corrected_segment_shift,
        corrections.list_item_variants,
        conflicts.deduplicated_channel_return,
    ),
    "Return and trends": (
        returns.cuisine_return,
        returns.platform_return,
        returns.return_by_pricing,
        returns.value_decile_return,
        cohorts.cohort_payback,
        trends.monthly_cac_trend,
        trends.return_change_breakdown,
        trends.segment_mix_drift,
        forecast.open_deal_forecast,
        comparisons.return_rate_intervals,
        comparisons.balanced_channel_win_rate,
        comparisons.win_drivers,
        sketches.approx_cost_value_quantiles,
    ),
    "The sales process": (
        cohorts.milestone_funnel,
        cohorts.stage_at_day_60,
        effort.speed_to_lead,
        effort.effort_response_curve,
        touches.best_call_times,
        durations.sales_cycle_percentiles,
        durations.time_to_close_survival,
        stages.stage_transitions,
        stages.open_deals_by_day,
        forecast.stage_win_probability,
        backtest.backtest_deal_forecast,
        losses.lost_reason_ranking,
        losses.lost_note_terms,
    ),
    "Accounts and audiences": (
        accounts.account_rollup,
        accounts.account_families,
        effort.top_open_leads,
        audiences.frequent_list_bundles,
        audiences.lookalike_leads,
        sketches.approx_distinct_reach,
        sketches.approx_audience_overlap,
    ),
    "Models": (
        propensity.win_propensity,
        imputation.impute_predicted_sales,
        notes.classify_lost_reasons,
        topics.lost_note_topics,
        clusters.cluster_leads,
    ),
    "Stream backfills": (
        ingest.stream_stage_leads,
        ingest.stream_stage_opportunities,
        ingest.stream_lead_exports,
        ingest.stream_lead_outcomes,
        totals.stream_monthly_unit_costs,
        totals.stream_weekly_touches,
        live_funnel.stream_live_funnel,
        stalled.stream_stalled_deals,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}

# Factories for streaming jobs that read from a landing folder. Each takes a warehouse, and some
# also need a source for static tables.
STREAMS: dict[str, Callable[..., StreamJob]] = {
    "lead_staging": ingest.lead_staging_job,
    "opportunity_staging": ingest.opportunity_staging_job,
    "export_loading": ingest.export_loading_job,
    "lead_outcomes": ingest.lead_outcomes_job,
    "unit_costs": totals.unit_costs_job,
    "weekly_touches": totals.weekly_touches_job,
    "live_funnel": live_funnel.live_funnel_job,
    "stalled_deals": stalled.stalled_deals_job,
}
