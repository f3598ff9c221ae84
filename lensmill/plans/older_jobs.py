"""Migrates jobs in the legacy formats (archived JSON documents and typed design jobs) to the current tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    desc,
    get,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from lensmill.functions.json_values import Json
from lensmill.functions.optics import index_band, is_valid_job, job_meridian
from lensmill.functions.products import split_product_key
from lensmill.operators.counts import POWER_KEY, count_by_power, align_counts_by_key
from lensmill.operators.designs import (
    PRODUCT,
    design_job_ms,
    flatten_designs,
    producing_lab,
    extract_product_entries,
    with_product_key,
)
from lensmill.operators.evaluation import with_columns_once
from lensmill.operators.fingerprints import fingerprint
from lensmill.operators.ranking import LEADERBOARD_SIZE, top_n_per_group
from lensmill.plans.views import power_view_table
from lensmill.schemas import JOB_COLUMNS, TABLE_SCHEMAS
from lensmill.session import new_work_path
from lensmill.sinks.folders import TableLayout
from lensmill.sinks.published import (
    QUARANTINE_PART,
    ROWS_PART,
    PublishedTable,
    TableVersion,
)
from lensmill.sources.master import MasterData
from lensmill.sources.tables import read_table, table_path

ARCHIVED_JOBS_LAYOUT = TableLayout(
    "archive_id bigint, job_no int, ts_ms bigint, lab_id string, sph double, cyl double, axis int, "
    "addition double, n_index string, product_id bigint, designs int"
)

_ARCHIVED_FIELDS = (
    "timestamp",
    "labid",
    "lab",
    "prescription",
    "index",
    "product_id",
    "design",
)
_BACKFILL = "backfill"

# Enough optional decimal places to format any double without scientific notation.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def normalise_documents(documents: DataFrame, path: str) -> TableVersion:
    """Publish the jobs in archived documents as a typed table, routing malformed documents to ``QUARANTINE_PART``.

    A document is a JSON array of jobs that specify their lab either in ``labid`` or in a ``lab`` array.
    Documents exported more than once are deduplicated, and a duplicate JSON key takes its last value.
    Both outputs are written in a single pass.
    """
    parsed = with_columns_once(
        documents.distinct(), elements=Json.parse(col("body")).elements()
    )
    is_malformed = col("elements").isNull()
    exploded = parsed.select(
        "archive_id",
        when(is_malformed, QUARANTINE_PART).otherwise(ROWS_PART).alias("part"),
        when(is_malformed, col("body")).alias("body"),
        posexplode_outer("elements").alias("position", "element"),
    )
    element = Json(col("element"))
    jobs = exploded.filter(element.is_object() | (col("part") == QUARANTINE_PART))
    jobs = with_columns_once(jobs, job=element.fields(*_ARCHIVED_FIELDS))
    jobs = with_columns_once(
        jobs, values=Json(col("job.prescription")).fields("sph", "cyl", "axis", "Add")
    )
    rows = jobs.select(
        "part",
        "body",
        "archive_id",
        (col("position") + 1).alias("job_no"),
        *_archived_job_columns(),
    )
    quarantine_layout = TableLayout(TABLE_SCHEMAS["legacy_documents"])
    table = PublishedTable(
        documents.sparkSession, path, ARCHIVED_JOBS_LAYOUT, quarantine=quarantine_layout
    )
    return table.publish_split(rows, col("part"))


def top_products(design_jobs: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``size`` products per country by count, with their share of the country's total."""
    entries = extract_product_entries(
        design_jobs, "country", producing_lab()["country"]
    )
    counts = entries.groupBy("country", *PRODUCT).count()
    totals = counts.groupBy("country").agg(F.sum("count").alias("total"))
    top_ranked = top_n_per_group(counts, ["country"], [desc("count"), *PRODUCT], size)
    share = col("count") / col("total")
    return top_ranked.join(totals, "country").select(
        "country", "place", *PRODUCT, "count", share.alias("share")
    )


def audit_product_keys(design_jobs: DataFrame) -> DataFrame:
    """Check whether each product round-trips through its key. A key maps to at most one product per separator."""
    entries = design_jobs.select(inline("design")).dropna(subset=list(PRODUCT))
    key_parts = split_product_key(col("product_key"))
    return with_product_key(entries.groupBy(*PRODUCT).count()).withColumns(
        {
            "split_name": key_parts["design_name"],
            "split_type": key_parts["design_type"],
            "is_damaged": key_parts != struct(*PRODUCT),
            "key_count": F.sum("count").over(Window.partitionBy("product_key")),
        }
    )


def backfill(design_jobs: DataFrame, master: MasterData) -> str:
    """Append the valid design jobs to the master data, deriving each index from the job's power band.

    Rows from earlier backfills are subtracted as a multiset, so the backfill is safe to rerun after the
    source table grows. Returns the new run's origin, which is based on a fingerprint of the table.
    Jobs without a lab or a finite power are written to ``MASTER/quarantine/ORIGIN``.
    """
    origin = f"{_BACKFILL}{fingerprint(design_jobs)}"
    if not master.has(origin):
        jobs = design_jobs.withColumns(
            {
                "lab_id": producing_lab()["lab_name"],
                "ts_ms": design_job_ms(),
                "n_index": index_band(job_meridian()),
            }
        )
        quarantine = backfill_quarantine(design_jobs.sparkSession, master, origin)
        if not quarantine.current().number:
            quarantine.publish(
                jobs.filter(~is_valid_job()).select(*design_jobs.columns)
            )
        valid_jobs = jobs.filter(is_valid_job()).select(*JOB_COLUMNS)
        if master.has(f"{_BACKFILL}*"):
            valid_jobs = valid_jobs.exceptAll(
                master.read_origins(f"{_BACKFILL}*").select(*JOB_COLUMNS)
            )
        master.append(valid_jobs, origin)
    return origin


def backfill_quarantine(
    spark: SparkSession, master: MasterData, origin: str
) -> PublishedTable:
    """Return the quarantine table of design jobs rejected by the backfill with the given origin."""
    return PublishedTable(
        spark,
        f"{master.path}/quarantine/{origin}",
        TableLayout(TABLE_SCHEMAS["design_jobs"]),
    )


def legacy_documents_normalise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the archived JSON documents to a table with the current job columns.

    Reads ``legacy_documents``. A job is identified by its ``archive_id`` and its ``job_no`` within that
    document. The two legacy formats have different fields, so missing or malformed fields become null and
    the rest of the job is kept. ``designs`` is the length of the job's design array.
    """
    documents = read_table(spark, data_dir, "legacy_documents")
    return normalise_documents(
        documents, output_dir or new_work_path(spark, "archived-jobs")
    ).read()


def design_jobs_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lens design in the legacy jobs, with its timestamp, lab and product key.

    Flattens the nested ``design_jobs`` for tools that cannot read arrays. Both timestamp formats are
    converted to ``ts_ms``. A job without designs is kept as one row with a null ``design_no``.
    """
    return flatten_designs(read_table(spark, data_dir, "design_jobs"))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 11 lens products per country, with their share of production.

    Reads ``design_jobs``. A product is a (``design_name``, ``design_type``) pair, and ``place`` ranks it by
    ``count`` within its ``country``. ``share`` is relative to the country's total, not just the top 11.
    """
    return top_products(read_table(spark, data_dir, "design_jobs"))


def product_key_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products would be corrupted or collide if they were aggregated by key and split back.

    Reads ``design_jobs``. Returns each ``design_name`` and ``design_type`` with its ``count``, its ``product_key``,
    the ``split_name`` and ``split_type`` parsed from that key, and ``is_damaged`` if they differ from the originals.
    ``key_count`` counts all entries with the same key, so it exceeds ``count`` when keys collide.
    """
    return audit_product_keys(read_table(spark, data_dir, "design_jobs"))


def legacy_backfill_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the design jobs to the history, refresh the power view and report the backfilled counts.

    The valid ``design_jobs`` are added as a new run on top of ``master_jobs``. Returns the refreshed view,
    where ``backfilled`` is the portion of each key's ``count`` that came from the design jobs.
    """
    root = output_dir or new_work_path(spark, "backfill")
    master = MasterData(
        spark, f"{root}/master", history=table_path(data_dir, "master_jobs")
    )
    backfill(read_table(spark, data_dir, "design_jobs"), master)
    view = power_view_table(spark, f"{root}/batch_view").publish(
        count_by_power(master.read())
    )
    backfilled_jobs = master.read_origins(f"{_BACKFILL}*")
    return align_counts_by_key(
        POWER_KEY, count=view.read(), backfilled=count_by_power(backfilled_jobs)
    )


def _archived_job_columns() -> list[Column]:
    job = {name: Json(col("job")[name]) for name in _ARCHIVED_FIELDS}
    prescription = {
        name: Json(col("values")[name]) for name in ("sph", "cyl", "axis", "Add")
    }
    first_lab = Json(get(job["lab"].elements(), 0)).fields("name")
    return [
        job["timestamp"].epoch_ms().alias("ts_ms"),
        coalesce(job["labid"].string(), Json(first_lab["name"]).string()).alias(
            "lab_id"
        ),
        prescription["sph"].number().alias("sph"),
        prescription["cyl"].number().alias("cyl"),
        prescription["axis"].integer("int").alias("axis"),
        prescription["Add"].number().alias("addition"),
        call_function(
            "format_number", job["index"].number(), lit(_PLAIN_DECIMAL_FORMAT)
        ).alias("n_index"),
        job["product_id"].integer().alias("product_id"),
        coalesce(array_size(job["design"].elements()), lit(0)).alias("designs"),
    ]
