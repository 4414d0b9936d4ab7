"""Table profiles that make up the sections of the data quality report."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    to_json,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from sitecast.functions.metrics import to_indicator, percent
from sitecast.operators.aggregates import greatest_per_key, with_totals
from sitecast.quality.columns import (
    date_span,
    describe_tables,
    null_profile,
    compute_group_stats,
    total,
    overall_date_span,
)
from sitecast.session import checkpoint, run_in_parallel
from sitecast.sources.schemas import (
    ATTEMPTS,
    CORE_TABLES,
    FAILED_NO_CAPACITY,
    PARCELS,
    TableSpec,
)
from sitecast.sources.tables import TableReader

SAMPLE_ROWS = 5

_GROUP_BY_COLUMNS = {
    ATTEMPTS: ("delivery_status", "attempt_number", "site_id"),
    PARCELS: ("parcel_size",),
}


class Profile:
    """Profiles of the core tables, each returned as a small DataFrame.

    Most derive from two summaries per table: grouped statistics and the distinct parcel or site count. Once
    :meth:`stored` checkpoints these, the full report scans the attempts table twice, plus one read for a sample.
    """

    def __init__(self, tables: TableReader) -> None:
        self._tables = tables
        self._tallies: dict[TableSpec, DataFrame] = {}
        self._entity_counts: dict[TableSpec, DataFrame] = {}

    def stored(self) -> Self:
        """Eagerly checkpoint the summaries for reuse across report sections."""
        summaries = [
            summarise(spec)
            for spec in CORE_TABLES
            for summarise in (self._tally, self._entities)
        ]
        summaries = run_in_parallel(self._tables.spark, checkpoint, summaries)
        self._tallies = dict(zip(CORE_TABLES, summaries[::2], strict=True))
        self._entity_counts = dict(zip(CORE_TABLES, summaries[1::2], strict=True))
        return self

    def overview(self) -> DataFrame:
        """Return the shape, null counts, distinct parcel or site count and date range of each core table."""

        def profile_table(spec: TableSpec) -> DataFrame:
            null_counts = [total(f"nulls_in_{column}") for column in spec.columns]
            return self._summaries(spec).agg(
                total("row_count").alias("row_count"),
                lit(len(spec.columns)).alias("column_count"),
                sum(null_counts).alias("null_cells"),
                sum(to_indicator(count > 0) for count in null_counts).alias(
                    "columns_with_nulls"
                ),
                total("entities").alias("distinct_entities"),
                *overall_date_span(),
            )

        # Collect the four rows into an array and explode it to add the grand total without rescanning the tables.
        overview_df = describe_tables(CORE_TABLES, profile_table).agg(
            collect_list(struct("*")).alias("tables"),
            F.sum("row_count").alias("total_rows"),
        )
        return overview_df.select(inline("tables"), "total_rows")

    def samples(self) -> DataFrame:
        """Return sample rows from each core table as JSON for manual inspection."""
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias(
            "sample_row"
        )
        return describe_tables(
            CORE_TABLES,
            lambda spec: self._tables.read(spec).limit(SAMPLE_ROWS).select(row_json),
        )

    def columns(self) -> DataFrame:
        """Return the data type and null count of each column in the core tables."""
        return describe_tables(
            CORE_TABLES, lambda spec: null_profile(self._tally(spec), spec)
        )

    def sites(self) -> DataFrame:
        """Return site counts per type with network-wide capacity statistics."""
        sites_df = self._tables.sites
        totals_df = sites_df.agg(
            count_distinct("site_id").alias("distinct_sites"),
            *_range_and_mean("capacity"),
        )
        return with_totals(
            sites_df.groupBy("site_type").agg(F.count("*").alias("site_count")),
            totals_df,
        )

    def parcels(self) -> DataFrame:
        """Return the size distribution with the table-level distinct parcel count, date range and weight statistics."""
        totals_df = self._tables.parcels.agg(
            F.count("*").alias("all_rows"),
            self._entities(PARCELS).scalar().alias("distinct_parcels"),
            *date_span(PARCELS),
            *_range_and_mean("weight_kg"),
        )
        return _with_share_of_total(
            self._tally(PARCELS).select("parcel_size", "row_count"),
            "row_count",
            totals_df,
        )

    def attempts(self) -> DataFrame:
        """Return the status and attempt number distributions with table-level statistics."""
        category_counts_df = (
            self._tally(ATTEMPTS)
            .select(
                "row_count",
                col("delivery_status").alias("status"),
                col("attempt_number").cast("string"),
            )
            .unpivot("row_count", ["status", "attempt_number"], "breakdown", "category")
            .groupBy("breakdown", "category")
            .agg(F.sum("row_count").alias("row_count"))
        )
        totals_df = self._summaries(ATTEMPTS).agg(
            total("row_count").alias("all_rows"),
            total("entities").alias("distinct_parcels"),
            try_divide(total("row_count"), total("entities")).alias(
                "attempts_per_parcel"
            ),
            *overall_date_span(),
            total(
                when(col("delivery_status") == FAILED_NO_CAPACITY, col("row_count"))
            ).alias("no_capacity_rows"),
        )
        return _with_share_of_total(category_counts_df, "row_count", totals_df)

    def final_outcomes(self) -> DataFrame:
        """Count parcels by final status. A reused tracking number is counted once, using its latest parcel."""
        outcomes_df = self._entities(ATTEMPTS).withColumnRenamed(
            "entities", "parcel_count"
        )
        return _with_share_of_total(
            outcomes_df,
            "parcel_count",
            outcomes_df.agg(F.sum("parcel_count").alias("all_rows")),
        )

    def redirections(self) -> DataFrame:
        """Count attempts per site, regardless of status, and compute each site's share of the total."""
        site_stats_df = self._tally(ATTEMPTS).filter(col("site_id").isNotNull())
        site_counts_df = site_stats_df.groupBy("site_id").agg(
            F.sum("row_count").alias("redirections")
        )
        redirections_df = with_totals(
            site_counts_df,
            site_counts_df.agg(F.sum("redirections").alias("total_redirections")),
        )
        return redirections_df.withColumn(
            "share_pct", percent(col("redirections"), col("total_redirections"))
        )

    def occupancy(self) -> DataFrame:
        """Return one row of summary statistics for the stored labels, including duplicate and superseded reports."""
        return self._tables.occupancy.agg(
            F.count("*").alias("row_count"),
            *_range_and_mean("fill_rate"),
            avg("daily_deliveries").alias("avg_daily_deliveries"),
            F.max("daily_deliveries").alias("max_daily_deliveries"),
        )

    def _tally(self, spec: TableSpec) -> DataFrame:
        if spec in self._tallies:
            return self._tallies[spec]
        return compute_group_stats(
            self._tables.read(spec), spec, _GROUP_BY_COLUMNS.get(spec, ())
        )

    def _entities(self, spec: TableSpec) -> DataFrame:
        """Count distinct parcels or sites, grouped by ``final_status`` for the attempts table."""
        if spec in self._entity_counts:
            return self._entity_counts[spec]
        df = self._tables.read(spec)
        if spec is ATTEMPTS:
            latest_df = greatest_per_key(
                df,
                ["tracking_number"],
                ["attempt_date", "attempt_number", "delivery_status"],
            )
            return latest_df.groupBy(col("delivery_status").alias("final_status")).agg(
                F.count("*").alias("entities")
            )
        return df.agg(
            count_distinct("tracking_number" if spec is PARCELS else "site_id").alias(
                "entities"
            )
        )

    def _summaries(self, spec: TableSpec) -> DataFrame:
        return self._tally(spec).unionByName(
            self._entities(spec), allowMissingColumns=True
        )


def estimate_distinct_parcels(tables: TableReader) -> DataFrame:
    """Estimate distinct parcels per month and overall, with about 1% error, without shuffling tracking numbers.

    Each task shuffles one HyperLogLog sketch per month. The overall estimate comes from the union of those sketches.
    """
    # HLL sketches ignore empty strings, which count as tracking numbers here. Hash the values so they are included.
    sketch = hll_sketch_agg(xxhash64("tracking_number"), lgConfigK=14)
    monthly_df = tables.attempts.groupBy(
        trunc("attempt_date", "month").alias("month")
    ).agg(F.count("*").alias("attempt_rows"), sketch.alias("sketch"))
    rollup_df = monthly_df.rollup("month").agg(
        F.sum("attempt_rows").alias("attempt_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_parcels"),
    )
    return rollup_df.select(
        coalesce(date_format("month", "yyyy-MM"), lit("ALL")).alias("period_name"),
        "attempt_rows",
        "distinct_parcels",
        (col("attempt_rows") / col("distinct_parcels")).alias("attempts_per_parcel"),
    )


def _range_and_mean(column: str) -> list[Column]:
    return [
        F.min(column).alias(f"min_{column}"),
        F.max(column).alias(f"max_{column}"),
        avg(column).alias(f"avg_{column}"),
    ]


def _with_share_of_total(
    group_counts_df: DataFrame, count: str, whole: DataFrame
) -> DataFrame:
    """Add each group's percentage of ``whole.all_rows``, followed by the other columns of ``whole``."""
    share_pct = percent(col(count), col("all_rows")).alias("share_pct")
    return with_totals(group_counts_df, whole).select(
        *group_counts_df.columns, share_pct, *whole.drop("all_rows").columns
    )
