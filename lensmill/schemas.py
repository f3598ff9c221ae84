"""Explicit schemas for the input tables and shared views. Schema inference is never used."""

PRESCRIPTION_SCHEMA = "struct<sph: double, cyl: double, axis: int, addition: double>"

TOPIC_RECORD_SCHEMA = (
    "msg_offset bigint, partition_id bigint, topic string, msg_key string, payload string, "
    "arrived_at timestamp"
)
REJECTED_RECORD_SCHEMA = (
    "partition_id bigint, msg_offset bigint, payload string, reason string"
)

JOB_COLUMNS = ("lab_id", "ts_ms", "prescription", "n_index")
JOB_SCHEMA = (
    f"lab_id string, ts_ms bigint, prescription {PRESCRIPTION_SCHEMA}, n_index string"
)
MASTER_JOB_SCHEMA = f"{JOB_SCHEMA}, run_dir string"

INDEX_VIEW_SCHEMA = "n_index string, lab string, count bigint"
POWER_VIEW_SCHEMA = f"meridian double, {INDEX_VIEW_SCHEMA}"
INDEX_TOTAL_SCHEMA = (
    "n_index string, lab string, count_x bigint, count_y bigint, count bigint"
)
POWER_TOTAL_SCHEMA = f"meridian double, {INDEX_TOTAL_SCHEMA}"

TABLE_SCHEMAS = {
    "raw_messages": TOPIC_RECORD_SCHEMA,
    "job_messages": TOPIC_RECORD_SCHEMA,
    "landing_lines": "dir_name string, file_name string, line_no bigint, line_text string",
    "master_jobs": MASTER_JOB_SCHEMA,
    "production_points": (
        "lab_id string, n_index string, series string, ts_ns bigint, amount bigint, received_at timestamp"
    ),
    "point_posts": "post_id bigint, received_at timestamp, body string",
    "design_jobs": (
        f"ts_text string, product_id bigint, prescription {PRESCRIPTION_SCHEMA}, "
        "design array<struct<design_name: string, design_type: string>>, "
        "lab array<struct<lab_name: string, country: string>>"
    ),
    "legacy_documents": "archive_id bigint, body string",
    "labs": "lab_id string, country string, time_zone string",
}
