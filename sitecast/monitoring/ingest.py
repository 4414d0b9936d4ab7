"""Daily ingestion status, derived from the ingest log.

A phase is considered complete once it has at least one log entry, regardless of status.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    lit,
    posexplode,
    sort_array,
    when,
)

from sitecast.functions.dates import date_literal
from sitecast.operators.aggregates import greatest_per_key, with_totals
from sitecast.operators.periods import last_day_subquery
from sitecast.sources.schemas import EVENING, INGEST_LOG, MORNING

FIRST_DAY = date(2024, 1, 1)
"""The ingestion start date when there are no parcels and no logged morning loads."""


def logged_days(ingest_log: DataFrame, phase: str) -> DataFrame:
    return ingest_log.filter(col("phase") == phase).select("batch_date").distinct()


def find_unscored_days(ingest_log: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return days with a logged morning load but no predictions for any site or model version."""
    scored_days = predictions.select(
        col("prediction_date").alias("batch_date")
    ).distinct()
    return logged_days(ingest_log, MORNING).join(scored_days, "batch_date", "left_anti")


def find_open_days(ingest_log: DataFrame) -> DataFrame:
    """Return days with a logged morning load but no evening load."""
    return logged_days(ingest_log, MORNING).join(
        logged_days(ingest_log, EVENING), "batch_date", "left_anti"
    )


def scoring_queue(ingest_log: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return unscored days in scoring order, numbered from 1. The collected list is bounded at one entry per day."""
    queue = find_unscored_days(ingest_log, predictions).agg(
        sort_array(collect_list("batch_date")).alias("days")
    )
    return queue.select(posexplode("days").alias("index", "pending_date")).select(
        "pending_date", (col("index") + 1).alias("queue_position")
    )


def loading_status(
    ingest_log: DataFrame, parcels: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return one row with the logged day count, latest date per phase, next date to load and scoring backlog."""

    def latest_batch_date(phase: str) -> Column:
        return F.max(when(col("phase") == phase, col("batch_date")))

    log_summary = ingest_log.agg(
        count_distinct("batch_date").alias("total_days"),
        latest_batch_date(MORNING).alias("last_morning_date"),
        latest_batch_date(EVENING).alias("last_evening_date"),
    )
    last_loaded_date = coalesce(
        last_day_subquery(parcels, "created_date"), col("last_morning_date")
    )
    next_date = coalesce(date_add(last_loaded_date, 1), date_literal(FIRST_DAY))
    backlog = find_unscored_days(ingest_log, predictions).agg(
        count("*").alias("pending_days"),
        F.min("batch_date").alias("first_pending_date"),
    )
    return with_totals(log_summary.withColumn("next_date", next_date), backlog)


def reconcile_log(
    ingest_log: DataFrame, parcels: DataFrame, attempts: DataFrame, occupancy: DataFrame
) -> DataFrame:
    """Reconcile the latest logged row count for each day and phase with the stored row count."""
    logged_counts = greatest_per_key(
        ingest_log.filter(col("phase").isin(MORNING, EVENING)),
        INGEST_LOG.key,
        ["log_id", "records_added"],
    )
    first_logged_date = ingest_log.agg(F.min("batch_date")).scalar()

    def select_phase_rows(phase: str, df: DataFrame, date_col: str) -> DataFrame:
        filtered = df.filter(col(date_col) >= first_logged_date)
        return filtered.select(
            col(date_col).alias("batch_date"), lit(phase).alias("phase"), "created_at"
        )

    stored_counts = (
        select_phase_rows(MORNING, parcels, "created_date")
        .unionByName(select_phase_rows(MORNING, attempts, "attempt_date"))
        .unionByName(select_phase_rows(EVENING, occupancy, "occupancy_date"))
        .groupBy(*INGEST_LOG.key)
        .agg(
            count("*").alias("stored_rows"),
            count_if(col("created_at").cast("date") > col("batch_date")).alias(
                "late_rows"
            ),
        )
    )
    difference = col("stored_rows") - col("records_added")
    return (
        logged_counts.drop("log_id")
        .join(stored_counts, list(INGEST_LOG.key), "left")
        .fillna(0, ["stored_rows", "late_rows"])
        .withColumns({"difference": difference, "counts_match": difference == 0})
    )
