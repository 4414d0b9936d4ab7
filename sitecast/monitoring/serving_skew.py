"""Training-serving skew: differences between the data available at scoring time and after late arrivals and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, collect_list, lit, struct

from sitecast.operators.asof import asof_join
from sitecast.operators.joins import broadcast_if_small, lookup_join
from sitecast.session import checkpoint

_SCORING_KEYS = ("site_id", "prediction_date", "prediction_timestamp")
_KNOWN_DAY_KEYS = ("site_id", "known_date")


def compare_known_with_final(predictions: DataFrame, occupancy: DataFrame) -> DataFrame:
    """For each prediction, compare the site's latest prior fill rate as of scoring time with its current value.

    A report is known if it was loaded at or before the prediction timestamp, and unknown if either timestamp is null.
    The final report is usually already known, so the point-in-time lookup runs only for the remaining predictions.
    """
    scored = predictions.select(
        "site_id", "prediction_date", "model_version", "prediction_timestamp"
    )
    reports = occupancy.select("site_id", "occupancy_date", "created_at", "fill_rate")
    final_reports = reports.toDF(
        "site_id", "final_date", "final_loaded_at", "final_fill_rate"
    )
    with_final = checkpoint(
        asof_join(
            scored,
            final_reports,
            ["site_id"],
            "prediction_date",
            "final_date",
            strict=True,
        )
    )

    is_final_known = coalesce(
        col("final_loaded_at") <= col("prediction_timestamp"), lit(False)
    )
    resolved = with_final.filter(is_final_known).withColumns(
        {"known_date": col("final_date"), "known_fill_rate": col("final_fill_rate")}
    )
    unresolved = with_final.filter(~is_final_known)
    known_reports = _reports_as_of_scoring(
        unresolved.select(*_SCORING_KEYS).dropna().distinct(), reports
    )

    same_date = col("known_date").eqNullSafe(col("final_date"))
    same_rate = col("known_fill_rate").eqNullSafe(col("final_fill_rate"))
    return resolved.unionByName(
        lookup_join(unresolved, known_reports, _SCORING_KEYS, "left")
    ).select(
        *scored.columns,
        "known_date",
        "known_fill_rate",
        "final_date",
        "final_fill_rate",
        (~(same_date & same_rate)).alias("is_skewed"),
    )


def _reports_as_of_scoring(scoring_times: DataFrame, reports: DataFrame) -> DataFrame:
    """Run a bitemporal lookup: find the latest prior date known at scoring time, then its latest known revision."""
    # Collect one entry per report date, so the array size is bounded regardless of the number of revisions.
    dates_by_site = (
        reports.groupBy("site_id", "occupancy_date")
        .agg(F.min("created_at").alias("first_loaded_at"))
        .groupBy("site_id")
        .agg(
            collect_list(struct("occupancy_date", "first_loaded_at")).alias("calendar")
        )
    )
    prediction_date = col("prediction_date")
    scored_at = col("prediction_timestamp")
    known_days = F.filter(
        "calendar",
        lambda x: (x.occupancy_date < prediction_date)
        & (x.first_loaded_at <= scored_at),
    )
    known_dates = checkpoint(
        lookup_join(scoring_times, dates_by_site, ["site_id"]).select(
            *_SCORING_KEYS, array_max(known_days.occupancy_date).alias("known_date")
        )
    )
    revisions = reports.toDF(*_KNOWN_DAY_KEYS, "known_loaded_at", "known_fill_rate")
    candidates = lookup_join(
        revisions,
        broadcast_if_small(known_dates.select(*_KNOWN_DAY_KEYS).distinct()),
        _KNOWN_DAY_KEYS,
        "left_semi",
    )
    known_reports = asof_join(
        known_dates,
        candidates,
        _KNOWN_DAY_KEYS,
        "prediction_timestamp",
        "known_loaded_at",
        slice_by="minute",
    )
    return known_reports.drop("known_loaded_at")
