"""Schema profiling of the JSON keys and types observed in message payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    count,
    flatten,
    inline,
    least,
    lit,
    regexp_count,
    replace,
    sequence,
    struct,
    transform,
)

from lensmill.functions.binding import let
from lensmill.functions.json_values import Json
from lensmill.operators.evaluation import checkpoint_to_storage, with_columns_once
from lensmill.sources.tables import read_table

TOPICS = ("raw_messages", "job_messages")

# Maximum nesting depth accepted by Spark's JSON parser.
_MAX_DEPTH = 1000

_TRAVERSAL_STATE_SCHEMA = "struct<level: array<struct<path: string, text: string>>, seen: array<struct<path: string, json_type: string>>>"


def json_member_types(payload: Json) -> Column:
    """Return the JSON Pointer and type of the root object (empty pointer) and of its members at every depth.

    The breadth-first traversal runs within each row, so it needs no shuffle. Arrays are not traversed.
    """

    def get_children(parent: Column) -> Column:
        def build_child(member: Column) -> Column:
            token = replace(
                replace(member["key"], lit("~"), lit("~0")), lit("/"), lit("~1")
            )
            return struct(
                concat(parent["path"], lit("/"), token).alias("path"),
                member["text"].alias("text"),
            )

        return transform(Json(parent["text"]).members(), build_child)

    def get_path_and_type(member: Column) -> Column:
        return struct(
            member["path"].alias("path"),
            Json(member["text"]).json_type().alias("json_type"),
        )

    def visit_level(level: Column, seen: Column | None) -> Column:
        types = transform(level, get_path_and_type)
        objects = F.filter(level, lambda x: Json(x["text"]).is_object())
        return struct(objects, types if seen is None else concat(seen, types)).cast(
            _TRAVERSAL_STATE_SCHEMA
        )

    def visit_next_level(acc: Column, _: Column) -> Column:
        return let(
            flatten(transform(acc["level"], get_children)),
            lambda level: visit_level(level, acc["seen"]),
        )

    root = array(struct(lit("").alias("path"), payload.text.alias("text")))
    depths = sequence(
        lit(1), least(regexp_count(payload.text, lit(r"\{")), lit(_MAX_DEPTH))
    )
    return aggregate(depths, visit_level(root, None), visit_next_level)["seen"]


def profile_payloads(records: DataFrame) -> DataFrame:
    """Count JSON object payloads by ``source_table``, ``path`` and ``json_type``, with first and last arrival times."""
    parsed = with_columns_once(records, parsed=Json.parse(col("payload")).text)
    payload = Json(col("parsed"))
    members = parsed.filter(payload.is_object()).select(
        "source_table", "arrived_at", inline(json_member_types(payload))
    )
    counts = checkpoint_to_storage(
        members.groupBy("source_table", "path", "json_type").agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    # Safe to broadcast: there is only one row per source table.
    totals = broadcast(
        counts.filter("path = ''").select(
            "source_table", col("records").alias("payloads")
        )
    )
    share = (col("records") / col("payloads")).alias("share")
    with_totals = counts.filter("path <> ''").join(totals, "source_table")
    return with_totals.select(
        "source_table", "path", "json_type", "records", share, "first_seen", "last_seen"
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types on both topics to detect schema drift: renamed, retyped and new fields.

    Reads every payload in ``raw_messages`` and ``job_messages`` that is a single well-formed JSON object, valid
    job or not. Returns each ``source_table``, ``path`` (a JSON Pointer) and ``json_type`` with its number of
    ``records``, their ``share`` of the table's object payloads, and the ``first_seen`` and ``last_seen`` times.
    """
    raw, enriched = (
        read_table(spark, data_dir, name).withColumn("source_table", lit(name))
        for name in TOPICS
    )
    return profile_payloads(raw.unionByName(enriched))
