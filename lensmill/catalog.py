"""Registry of queries by name. Each takes a SparkSession and an input table directory, and returns a DataFrame.

Queries that write output also accept an ``output_dir``. Reusing it resumes a stream from its checkpoint
or overwrites a table. If it is omitted, the query starts fresh in a new location under the shared directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lensmill.models import (
    forecast,
    index_choice,
    lab_segments,
    stock_centres,
    unusual_jobs,
)
from lensmill.plans import (
    batch_layer,
    cleanup,
    dashboard,
    distributions,
    estimates,
    exports,
    lab_register,
    leaderboards,
    master_upkeep,
    older_jobs,
    payload_profile,
    production_history,
    quality,
    rejections,
    series,
    serving,
    topic_checks,
    view_history,
    views,
)
from lensmill.streaming import (
    alternating,
    delivery,
    enrichment,
    inspection,
    intake,
    interval_landing,
    intervals,
    layers,
    live_dashboard,
    lookup,
    monitoring,
    posts,
    products,
    recovery,
    resends,
    service,
    sessions,
    speed,
)

_QUERIES = (
    alternating.speed_views_alternating,
    delivery.etl_delivery_audit,
    enrichment.etl_enrich_stream,
    inspection.topic_record_dump,
    inspection.stream_preview,
    intake.landing_handoff_stream,
    interval_landing.landing_dump_stream,
    intervals.interval_power_counts,
    intervals.running_index_counts,
    intervals.leaderboard_score_upsert,
    layers.three_layer_run,
    layers.serving_index_run,
    layers.raw_to_total_run,
    live_dashboard.live_dashboard_stream,
    lookup.stream_view_lookup,
    monitoring.stream_production_10m,
    monitoring.stream_trailing_totals,
    monitoring.stream_closed_buckets,
    monitoring.raw_to_dashboard_run,
    posts.point_posts_upsert,
    posts.posts_to_dashboard_run,
    products.stream_product_counts,
    recovery.rejected_jobs_recovery,
    resends.stream_resend_dedup,
    service.live_layers_service,
    sessions.stream_lab_sessions,
    speed.speed_layer_stream,
    batch_layer.batch_layer_run,
    cleanup.restart_cleanup_run,
    dashboard.dashboard_production_graph,
    dashboard.dashboard_lab_share,
    dashboard.lab_share_ranges,
    distributions.power_distribution_by_index,
    distributions.lab_index_mix,
    distributions.lab_mix_drift,
    estimates.approx_distinct_prescriptions,
    estimates.approx_point_delay_quantiles,
    estimates.approx_frequent_prescriptions,
    estimates.sampled_power_distribution,
    exports.master_json_export,
    exports.line_protocol_backfill,
    exports.landing_files_copy,
    lab_register.country_daily_production,
    lab_register.lab_registry_audit,
    leaderboards.index_leaderboard,
    leaderboards.leaderboard_daily_moves,
    master_upkeep.master_compaction,
    master_upkeep.master_index_repair,
    master_upkeep.master_replay_dedup,
    older_jobs.legacy_documents_normalise,
    older_jobs.design_jobs_flatten,
    older_jobs.top_products_by_country,
    older_jobs.product_key_split_audit,
    older_jobs.legacy_backfill_merge,
    payload_profile.payload_schema_profile,
    production_history.production_downsample,
    production_history.production_drop_alerts,
    production_history.jobs_points_reconcile,
    quality.index_band_audit,
    quality.prescription_quality_report,
    rejections.rejections_by_sender,
    series.points_last_write_wins,
    serving.serving_total_refresh,
    serving.serving_total_left,
    topic_checks.message_decode_quarantine,
    topic_checks.topic_offset_audit,
    view_history.batch_view_versions,
    view_history.view_upsert_increment,
    views.batch_index_view,
    views.power_view_documents,
    views.top_power_groups,
    views.power_view_rollup,
    forecast.production_forecast,
    index_choice.index_choice_model,
    lab_segments.lab_mix_clusters,
    stock_centres.stock_power_centres,
    unusual_jobs.unusual_prescription_scores,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _QUERIES
}


def requires_output_dir(name: str) -> bool:
    """Return whether a query accepts an ``output_dir``. Queries that don't are read-only."""
    return "output_dir" in inspect.signature(QUERIES[name]).parameters
