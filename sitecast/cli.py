"""Command-line interface with one subcommand per job, so jobs can run from any scheduler."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sitecast.catalogue.registry import Registry
from sitecast.datasets.snapshots import training_snapshots
from sitecast.errors import SitecastError
from sitecast.features.store import FeatureStore
from sitecast.features.views import FEATURE_SETS, FORECAST, VIEWS
from sitecast.functions.dates import utc_now
from sitecast.functions.metrics import GOOD_MAE
from sitecast.jobs import (
    actuals,
    closing,
    cycle,
    loading,
    reporting,
    rollout,
    scoring,
    selection,
    training,
)
from sitecast.jobs.drift_retraining import RetrainingPolicy, retrain_on_drift
from sitecast.jobs.site_updates import update_sites
from sitecast.jobs.weekly_retraining import replay_weekly_retraining
from sitecast.models.boosting import LOSSES, BoostingParams
from sitecast.monitoring.accuracy import summarise_metrics
from sitecast.monitoring.alerts import get_top_alerts
from sitecast.monitoring.ingest import loading_status
from sitecast.plans.discovery import all_queries
from sitecast.session import build_session
from sitecast.settings import (
    ENVIRONMENTS,
    EXPIRY_DAYS,
    Deployment,
    Environment,
    SplitDays,
)
from sitecast.sources.schemas import CORE_TABLES, INGEST_LOG, PREDICTIONS, STAGED_SCORES
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import Warehouse
from sitecast.streaming import accuracy, attempts, demand, status

log = logging.getLogger("sitecast")

_STREAMS = {
    stream.target.name: stream
    for stream in (
        attempts.EVENT_STREAM,
        attempts.OCCUPANCY_STREAM,
        status.STATUS_STREAM,
        attempts.ALERT_STREAM,
        demand.DEMAND_STREAM,
        accuracy.ACCURACY_STREAM,
    )
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_view_key_value(text: str) -> tuple[str, str]:
    name, value = _parse_key_value(text)
    if name not in VIEWS:
        raise argparse.ArgumentTypeError(f"{name} is not one of {', '.join(VIEWS)}")
    return name, value


def _parse_view_parameters(text: str) -> tuple[str, dict]:
    name, parameters = _parse_view_key_value(text)
    return name, dict(json.loads(parameters))


_REPEATABLE_KWARGS = dict(action="append", default=[])
_OPTIONS = {
    "--warehouse": dict(
        required=True, help="folder of the stored tables, features and models"
    ),
    "--core": dict(
        help="folder of the core tables and the ingest log, if environments share them"
    ),
    "--env": dict(choices=ENVIRONMENTS, default="base", help="which presets to use"),
    "--now": dict(
        type=datetime.fromisoformat,
        help="the UTC time to record in place of the present",
    ),
    "--conf": dict(
        type=_parse_key_value,
        **_REPEATABLE_KWARGS,
        metavar="KEY=VALUE",
        help="a Spark setting",
    ),
    "--show": dict(type=int, default=50, help="how many rows of the result to print"),
    "--input": dict(required=True, help="folder of the delivered or staged tables"),
    "--output": dict(required=True, help="folder to write to"),
    "--date": dict(
        type=date.fromisoformat, help="the day to work on; by default the job finds it"
    ),
    "--first": dict(
        type=date.fromisoformat, required=True, help="the first day of the range"
    ),
    "--last": dict(
        type=date.fromisoformat, required=True, help="the last day of the range"
    ),
    "--promote": dict(action="store_true", help="make the new version the default"),
    "--confirm": dict(action="store_true", help="really remove the rows"),
    "--threshold": dict(
        type=float, help="the fill rate above which to alert, in place of the preset"
    ),
    "--limit": dict(type=int, default=20, help="how many alerts to list"),
    "--max-mae": dict(
        type=float,
        default=GOOD_MAE,
        help="the mean absolute error that counts as too far off",
    ),
    "--max-test-mse": dict(
        type=float, help="the quality gate's limit, in place of the preset"
    ),
    "--split-days": dict(
        type=int, nargs=4, metavar=("TRAIN", "VALIDATION", "TEST", "HORIZON")
    ),
    "--feature-set": dict(choices=FEATURE_SETS, default=FORECAST.name),
    "--dataset-version": dict(
        help="pin the dataset; by default it is named after the latest load"
    ),
    "--pin": dict(
        type=_parse_view_key_value,
        **_REPEATABLE_KWARGS,
        metavar="VIEW=VERSION",
        help="read this version of a feature view",
    ),
    "--site-buckets": dict(
        type=int,
        help="train from copies of the views with this many buckets of sites; 0 for none",
    ),
    "--version": dict(
        type=_parse_view_key_value,
        **_REPEATABLE_KWARGS,
        metavar="VIEW=VERSION",
        help="publish a view under this version",
    ),
    "--define": dict(
        type=_parse_view_parameters,
        **_REPEATABLE_KWARGS,
        metavar="VIEW=JSON",
        help="publish it with these parameters",
    ),
    "--enable": dict(
        choices=VIEWS,
        **_REPEATABLE_KWARGS,
        metavar="VIEW",
        help="use a view that the preset disables",
    ),
    "--disable": dict(
        choices=VIEWS,
        **_REPEATABLE_KWARGS,
        metavar="VIEW",
        help="neither publish nor use a view",
    ),
    "--overwrite": dict(
        action=argparse.BooleanOptionalAction,
        help="whether an existing version may be replaced",
    ),
    "--name": dict(required=True, help="the version to give the new model"),
    "--closed-as-empty": dict(
        action="store_true",
        help="count a closed day without a report as a fill rate of 0",
    ),
    "--trees": dict(type=int, default=BoostingParams.trees),
    "--max-depth": dict(type=int, default=BoostingParams.max_depth),
    "--learning-rate": dict(type=float, default=BoostingParams.learning_rate),
    "--loss": dict(choices=LOSSES, default=BoostingParams.loss),
    "--losses": dict(
        choices=LOSSES, nargs="+", default=LOSSES, help="the losses to try"
    ),
    "--learning-rates": dict(
        type=float, nargs="+", default=selection.LEARNING_RATES, help="the rates to try"
    ),
    "--model-version": dict(
        help='pin the model, or say "latest"; by default the promoted one is used'
    ),
    "--no-fallback": dict(
        action="store_true",
        help="fail if no model is promoted, and do not use the newest",
    ),
    "--score-column": dict(default="output_score"),
    "--expiry-days": dict(type=int, default=EXPIRY_DAYS),
    "--interval": dict(
        help='keep running at this pace, such as "5 minutes"; by default stop when caught up'
    ),
    "table": dict(choices=_STREAMS, help="the table to keep current"),
    "name": dict(choices=all_queries(), metavar="name", help="one of %(choices)s"),
}
_COMMON_OPTIONS = ("--conf", "--show")
_WAREHOUSE_OPTIONS = ("--warehouse", "--core", "--env", "--now")
_DATASET_OPTIONS = (
    "--feature-set",
    "--split-days",
    "--dataset-version",
    "--pin",
    "--site-buckets",
)
_PUBLISH_OPTIONS = ("--version", "--define", "--enable", "--disable", "--overwrite")
_BOOSTING_OPTIONS = ("--trees", "--max-depth", "--learning-rate", "--loss")
_GRID_SEARCH_OPTIONS = ("--trees", "--max-depth", "--learning-rates", "--losses")


@dataclass(frozen=True)
class RunContext:
    """The Spark session, parsed arguments and resolved settings for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse, self.args.core)

    @property
    def tables(self) -> TableReader:
        """The warehouse with recovery disabled, for read-only commands."""
        return Warehouse(self.spark, self.args.warehouse, self.args.core, recover=False)

    @property
    def input(self) -> TableReader:
        return TableReader(self.spark, self.args.input)

    @property
    def environment(self) -> Environment:
        return ENVIRONMENTS[self.args.env]

    @property
    def threshold(self) -> float:
        return (
            self.environment.alert_threshold
            if self.args.threshold is None
            else self.args.threshold
        )

    @property
    def split_days(self) -> SplitDays:
        return (
            SplitDays(*self.args.split_days)
            if self.args.split_days
            else self.environment.split_days
        )

    @property
    def deployment(self) -> Deployment:
        """The environment's deployment settings with command-line overrides applied."""
        preset, overrides = self.environment.deployment, vars(self.args)
        return replace(
            preset,
            versions={**preset.versions, **dict(overrides.get("version", ()))},
            parameters={**preset.parameters, **dict(overrides.get("define", ()))},
            pins={**preset.pins, **dict(overrides.get("pin", ()))},
            disabled=preset.disabled.difference(overrides.get("enable", ())).union(
                overrides.get("disable", ())
            ),
            allow_overwrite=(
                preset.allow_overwrite
                if overrides.get("overwrite") is None
                else overrides["overwrite"]
            ),
            site_buckets=(
                preset.site_buckets
                if overrides.get("site_buckets") is None
                else overrides["site_buckets"]
            ),
        )

    @property
    def boosting(self) -> BoostingParams:
        return BoostingParams(
            self.args.trees,
            self.args.max_depth,
            self.args.learning_rate,
            loss=self.args.loss,
        )

    @property
    def max_test_mse(self) -> float:
        return (
            self.environment.max_test_mse
            if self.args.max_test_mse is None
            else self.args.max_test_mse
        )


Handler = Callable[[RunContext], DataFrame | str]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command("quality-report", "--input", "--output")
def _quality_report(run: RunContext) -> DataFrame:
    """Write a data quality report for source data before it is loaded."""
    return reporting.write_quality_report(
        run.input, Warehouse(run.spark, run.args.output)
    )


@_register_command("full-load", *_WAREHOUSE_OPTIONS, "--input")
def _full_load(run: RunContext) -> DataFrame:
    """Overwrite the core tables with a full extract."""
    return loading.full_load(run.input, run.warehouse, run.args.now)


@_register_command("import", *_WAREHOUSE_OPTIONS, "--input")
def _import(run: RunContext) -> str:
    """Import an existing network's tables unchanged, including reported occupancy, predictions and the ingest log."""
    specs = (*CORE_TABLES, PREDICTIONS, INGEST_LOG)
    run.warehouse.copy_from(run.input, specs)
    return f"Imported {', '.join(spec.name for spec in specs)}"


@_register_command("update-sites", *_WAREHOUSE_OPTIONS, "--input")
def _update_sites(run: RunContext) -> DataFrame:
    """Overwrite the sites table and update features for the changed sites and their neighbours."""
    return update_sites(run.input, run.warehouse)


@_register_command("morning-load", *_WAREHOUSE_OPTIONS, "--input", "--date")
def _morning_load(run: RunContext) -> DataFrame:
    """Append the staged batches that are not loaded yet."""
    return loading.morning_load(run.input, run.warehouse, run.args.date, run.args.now)


@_register_command("close-day", *_WAREHOUSE_OPTIONS, "--date")
def _close_day(run: RunContext) -> str:
    """Compute a day's occupancy from its attempts and populate its actuals."""
    return f"Closed {closing.close_day(run.warehouse, run.args.date, run.args.now)}"


@_register_command("close-open-days", *_WAREHOUSE_OPTIONS)
def _close_open_days(run: RunContext) -> DataFrame:
    """Close every day that has a morning load but no end-of-day close."""
    return closing.close_open_days(run.warehouse, run.args.now)


@_register_command("daily-cycle", *_WAREHOUSE_OPTIONS, "--input", "--threshold")
def _daily_cycle(run: RunContext) -> DataFrame:
    """Load, score, close and evaluate each new staged day."""
    return cycle.run_days(
        run.input, run.warehouse, threshold=run.threshold, now=run.args.now
    )


@_register_command("rollback", *_WAREHOUSE_OPTIONS, "--confirm")
def _rollback(run: RunContext) -> DataFrame:
    """Roll back all daily loads and truncate the predictions table."""
    return loading.rollback_batches(run.warehouse, confirm=run.args.confirm)


@_register_command("export-csv", *_WAREHOUSE_OPTIONS, "--output")
def _export_csv(run: RunContext) -> DataFrame:
    """Write the core tables as CSV."""
    return reporting.export_csv(run.tables, run.args.output)


@_register_command("publish-features", *_WAREHOUSE_OPTIONS, *_PUBLISH_OPTIONS)
def _publish_features(run: RunContext) -> str:
    """Publish the feature views, using the environment's versions and overwrite policy unless overridden."""
    results = FeatureStore(run.warehouse).publish(
        VIEWS.values(), run.deployment, run.args.now
    )
    return "\n".join(f"{view.name}: {result}" for view, result in results.items())


@_register_command("refresh-features", *_WAREHOUSE_OPTIONS, "--pin")
def _refresh_features(run: RunContext) -> str:
    """Refresh the published feature views from their source tables."""
    store = FeatureStore(run.warehouse)
    results = store.refresh(store.published(VIEWS.values(), dict(run.args.pin)))
    return "\n".join(f"{view.name}: {result}" for view, result in results.items())


@_register_command("prepare-datasets", *_WAREHOUSE_OPTIONS, *_DATASET_OPTIONS)
def _prepare_datasets(run: RunContext) -> str:
    """Store the labelled dataset and its splits as versioned snapshots."""
    snapshots = training_snapshots(
        run.warehouse,
        FEATURE_SETS[run.args.feature_set],
        run.split_days,
        version=run.args.dataset_version,
        deployment=run.deployment,
        now=run.args.now,
    )
    return "\n".join(
        f"{name}: {snapshot.artifact}" for name, snapshot in snapshots.items()
    )


@_register_command(
    "train",
    *_WAREHOUSE_OPTIONS,
    *_DATASET_OPTIONS,
    *_BOOSTING_OPTIONS,
    "--max-test-mse",
)
def _train(run: RunContext) -> DataFrame:
    """Train a model, and promote it if it passes the quality gate."""
    return training.train_and_promote(
        run.warehouse,
        split_days=run.split_days,
        max_test_mse=run.max_test_mse,
        dataset_version=run.args.dataset_version,
        deployment=run.deployment,
        feature_set=FEATURE_SETS[run.args.feature_set],
        boosting=run.boosting,
        now=run.args.now,
    )


@_register_command(
    "select-model",
    *_WAREHOUSE_OPTIONS,
    *_DATASET_OPTIONS,
    *_GRID_SEARCH_OPTIONS,
    "--max-test-mse",
    "--promote",
)
def _select_model(run: RunContext) -> DataFrame:
    """Grid search over loss functions and learning rates, and register the best model on the validation set."""
    args = run.args
    return selection.select_model(
        run.warehouse,
        selection.build_parameter_grid(
            args.losses, args.learning_rates, BoostingParams(args.trees, args.max_depth)
        ),
        split_days=run.split_days,
        max_test_mse=run.max_test_mse,
        promote=args.promote,
        dataset_version=args.dataset_version,
        deployment=run.deployment,
        feature_set=FEATURE_SETS[args.feature_set],
        now=args.now,
    ).trials


@_register_command(
    "train-on-range",
    *_WAREHOUSE_OPTIONS,
    *_BOOSTING_OPTIONS,
    "--first",
    "--last",
    "--promote",
    "--pin",
    "--site-buckets",
)
def _train_on_range(run: RunContext) -> str:
    """Train and register a model on all labels in a date range, skipping the quality gate."""
    args = run.args
    model = training.train_on_range(
        run.warehouse,
        args.first,
        args.last,
        promote=args.promote,
        deployment=run.deployment,
        boosting=run.boosting,
        now=args.now,
    )
    return f"Saved {model}"


@_register_command(
    "roll-out",
    *_WAREHOUSE_OPTIONS,
    *_PUBLISH_OPTIONS,
    *_BOOSTING_OPTIONS,
    "--name",
    "--pin",
    "--split-days",
)
def _roll_out(run: RunContext) -> DataFrame:
    """Publish changed feature views, train a candidate model on them, and store its forecasts for comparison."""
    deployments = {run.args.name: run.deployment}
    scored = rollout.roll_out(
        run.warehouse,
        deployments,
        split_days=run.split_days,
        boosting=run.boosting,
        now=run.args.now,
    )
    return scored.drop(*FORECAST.features)


@_register_command("replay-weekly-retraining", *_WAREHOUSE_OPTIONS, *_BOOSTING_OPTIONS)
def _replay_weekly_retraining(run: RunContext) -> DataFrame:
    """Backtest retraining the model every Monday."""
    return replay_weekly_retraining(
        run.warehouse,
        deployment=run.deployment,
        boosting=run.boosting,
        now=run.args.now,
    )


@_register_command(
    "retrain-on-drift", *_WAREHOUSE_OPTIONS, *_BOOSTING_OPTIONS, "--max-mae"
)
def _retrain_on_drift(run: RunContext) -> DataFrame:
    """Score newly ingested days in order, retraining whenever error or drift exceeds its threshold."""
    policy = RetrainingPolicy(
        max_mae=run.args.max_mae, max_test_mse=run.environment.max_test_mse
    )
    return retrain_on_drift(
        run.warehouse,
        policy,
        deployment=run.deployment,
        boosting=run.boosting,
        now=run.args.now,
    )


@_register_command("expire-versions", *_WAREHOUSE_OPTIONS, "--expiry-days")
def _expire_versions(run: RunContext) -> DataFrame:
    """Expire unused model and dataset versions that are past the retention period."""
    return (
        Registry(run.warehouse)
        .expire(run.args.now or utc_now(), run.args.expiry_days)
        .drop("built_from")
    )


@_register_command(
    "score",
    *_WAREHOUSE_OPTIONS,
    "--date",
    "--threshold",
    "--model-version",
    "--no-fallback",
    "--pin",
)
def _score(run: RunContext) -> DataFrame:
    """Score every site for the earliest day without predictions."""
    return scoring.score_pending(
        run.warehouse,
        run.args.date,
        threshold=run.threshold,
        model_version=run.args.model_version,
        fallback=not run.args.no_fallback,
        deployment=run.deployment,
        view_pins=dict(run.args.pin),
        now=run.args.now,
    )


@_register_command(
    "score-range",
    *_WAREHOUSE_OPTIONS,
    "--first",
    "--last",
    "--threshold",
    "--model-version",
    "--pin",
)
def _score_range(run: RunContext) -> DataFrame:
    """Score every site over a date range with one model version."""
    return scoring.score_range(
        run.warehouse,
        run.args.first,
        run.args.last,
        threshold=run.threshold,
        model_version=run.args.model_version,
        deployment=run.deployment,
        view_pins=dict(run.args.pin),
        now=run.args.now,
    ).records


@_register_command("score-backlog", *_WAREHOUSE_OPTIONS, "--threshold")
def _score_backlog(run: RunContext) -> DataFrame:
    """Backfill predictions for all unscored days using the last known fill rate."""
    return scoring.score_backlog(
        run.warehouse, threshold=run.threshold, now=run.args.now
    )


@_register_command(
    "write-predictions", *_WAREHOUSE_OPTIONS, "--input", "--score-column"
)
def _write_predictions(run: RunContext) -> DataFrame:
    """Append staged model output as prediction records."""
    return scoring.write_predictions(
        run.warehouse, run.input.read_undeclared(STAGED_SCORES), run.args.score_column
    )


@_register_command(
    "evaluate", *_WAREHOUSE_OPTIONS, "--date", "--threshold", "--closed-as-empty"
)
def _evaluate(run: RunContext) -> DataFrame:
    """Evaluate predictions for the latest day that has actuals."""
    return actuals.evaluate_day(
        run.warehouse,
        run.args.date,
        run.threshold,
        closed_as_empty=run.args.closed_as_empty,
    )


@_register_command("backfill-actuals", *_WAREHOUSE_OPTIONS, "--closed-as-empty")
def _backfill_actuals(run: RunContext) -> DataFrame:
    """Backfill late-arriving actuals."""
    return actuals.backfill_actuals(
        run.warehouse, closed_as_empty=run.args.closed_as_empty
    )


@_register_command("settle-closed-days", *_WAREHOUSE_OPTIONS, "--threshold")
def _settle_closed_days(run: RunContext) -> DataFrame:
    """Populate actuals for all pending forecasts on closed days, and show how the open alerts were resolved."""
    return actuals.settle_closed_days(run.warehouse, run.threshold)


@_register_command("overwrite-actuals", *_WAREHOUSE_OPTIONS)
def _overwrite_actuals(run: RunContext) -> DataFrame:
    """Recompute all actuals after data corrections."""
    return actuals.overwrite_actuals(run.warehouse)


@_register_command("error-alerts", *_WAREHOUSE_OPTIONS, "--max-mae")
def _error_alerts(run: RunContext) -> DataFrame:
    """Store per-site errors and record alerts for sites whose MAE over the last week exceeds the threshold."""
    reporting.store_site_errors(run.warehouse)
    return reporting.record_error_alerts(run.warehouse, run.args.max_mae)


@_register_command("status", *_WAREHOUSE_OPTIONS)
def _status(run: RunContext) -> DataFrame:
    """Show the progress of daily loading and scoring."""
    return loading_status(
        run.tables.ingest_log, run.tables.parcels, run.tables.predictions
    )


@_register_command("alerts", *_WAREHOUSE_OPTIONS, "--threshold", "--limit")
def _alerts(run: RunContext) -> DataFrame:
    """Show the sites most likely to reach capacity."""
    return get_top_alerts(
        run.tables.predictions, run.tables.sites, run.args.limit, run.threshold
    )


@_register_command("summary", *_WAREHOUSE_OPTIONS)
def _summary(run: RunContext) -> DataFrame:
    """Show recent and overall accuracy."""
    return summarise_metrics(run.tables.predictions)


@_register_command("stream", "table", *_WAREHOUSE_OPTIONS, "--input", "--interval")
def _stream(run: RunContext) -> str:
    """Run a streaming query that updates a table as files arrive in the input directory."""
    _STREAMS[run.args.table].start(
        run.input, run.warehouse, interval=run.args.interval
    ).awaitTermination()
    return f"{run.args.table} is up to date"


@_register_command("query", "name", "--input")
def _query(run: RunContext) -> DataFrame:
    """Run a report or dry-run a job without modifying the input tables."""
    return all_queries()[run.args.name](run.spark, run.args.input)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sitecast", description="Forecast and monitor the fill rate of sites."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in (*options, *_COMMON_OPTIONS):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.handler(RunContext(build_session(dict(args.conf)), args))
    except SitecastError as exc:
        log.error("%s", exc)
        return 1
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    else:
        print(result)
    return 0
