"""End-to-end CLI test of the operator workflow over a delivery network's first days."""

import pytest

from sitecast.cli import main
from tests.support.tables import at, attempt, day, parcel, site, staged, write_tables


@pytest.fixture
def delivery(tmp_path):
    def make_daily_attempts(day_number):
        return [
            attempt(f"P{day_number}", day_number, site_id)
            for site_id in (1, 2, 3)
            for _ in range(3 * site_id)
        ]

    score = dict(
        site_id=1,
        prediction_date=day(14),
        model_version="ext",
        output_score=0.95,
        scored_at=at(13),
    )
    return write_tables(
        tmp_path / "delivery",
        sites=[site(1), site(2), site(3)],
        parcels=[parcel(f"P{day_number}", day_number) for day_number in range(1, 11)],
        delivery_attempts=[
            row
            for day_number in range(1, 11)
            for row in make_daily_attempts(day_number)
        ],
        staged_attempts=staged(
            {day_number: make_daily_attempts(day_number) for day_number in (11, 12, 13)}
        ),
        staged_scores=[score],
    )


def test_end_to_end_load_forecast_evaluate_and_rollback(
    spark, delivery, tmp_path, capsys
):
    def run_cli(command, exit_code=0):
        needs_warehouse = command.split()[0] not in ("query", "quality-report")
        assert (
            main(
                command.split()
                + ["--warehouse", str(tmp_path / "warehouse")] * needs_warehouse
            )
            == exit_code
        )
        return capsys.readouterr().out.replace(" ", "")

    assert "|delivery_attempts|180|" in run_cli(
        f"quality-report --input {delivery} --output {tmp_path}/report"
    )
    assert "|occupancy|30|30|" in run_cli(f"full-load --input {delivery}")
    assert "temporal_features:DISABLED" in run_cli("publish-features --env dev")
    run_cli("prepare-datasets --env dev --feature-set occupancy", exit_code=1)
    publish_args = (
        "--no-overwrite --enable temporal_features --version temporal_features=2"
    )
    publish_output = run_cli(f"publish-features --env dev {publish_args}")
    assert (
        "historical_features:KEPT" in publish_output
        and "temporal_features:CREATED" in publish_output
    )
    assert "_train_5-1-1h1" in run_cli("prepare-datasets --split-days 5 1 1 1")
    run_cli(
        "prepare-datasets --split-days 5 1 1 1 --dataset-version bucketed --site-buckets 2"
    )
    assert len(list(tmp_path.rglob("*-in-2-buckets.parquet"))) == 2
    assert "promote_model" in run_cli(
        "train --split-days 5 1 1 1 --trees 1 --now 2024-07-11T02:00"
    )

    assert "|2024-07-11|LOADED|0|18|" in run_cli(
        f"morning-load --input {delivery} --date 2024-07-11"
    )
    assert "|1|2024-07-11|" in run_cli("status")
    run_cli("score --pin geospatial_features=9.9", exit_code=1)
    assert run_cli("score --no-fallback").count("v20240711_020000") == 3
    run_cli("evaluate", exit_code=1)
    assert "Closed2024-07-11" in run_cli("close-day")
    assert "|2024-07-11|3|" in run_cli("evaluate")
    assert "historical_features:MERGED" in run_cli("refresh-features")

    run_cli(f"morning-load --input {delivery} --date 2024-07-12")
    assert run_cli("score-backlog --env prod").count("true") == 1
    assert "|2024-07-12|0|3|18|3|" in run_cli("close-open-days")
    assert "|2024-07-13|18|3|3|3|0.0|1|1|" in run_cli(f"daily-cycle --input {delivery}")
    assert (
        run_cli("score-range --first 2024-07-12 --last 2024-07-13").count(
            "v20240711_020000"
        )
        == 6
    )
    assert "|2024-07-13|6|6|" in run_cli("backfill-actuals")
    assert "|2024-07-13|last_value|3|0.0|" in run_cli("summary")
    assert "|ext|" in run_cli(f"write-predictions --input {delivery}")
    assert "|1|1|Site1|2024-07-14|ext|0.95|10|10|1|" in run_cli("alerts --limit 1")
    assert "|log_key|6|0|true|" in run_cli(
        f"query validate_constraints --input {tmp_path}/warehouse"
    )
    assert "uptodate" in run_cli(f"stream live_occupancy --input {delivery}")
    wider_radius_args = (
        '--version geospatial_features=1.1 --define geospatial_features={"metres":2000}'
    )
    assert (
        run_cli(
            f"roll-out --name wider {wider_radius_args} --split-days 5 1 1 1 --trees 1"
        ).count("geospatial_features->1.1")
        == 12
    )
    assert "|2024-07-13|wider|3|0|0|" in run_cli("settle-closed-days")
    trials_output = run_cli(
        "select-model --split-days 5 1 1 1 --trees 1 --learning-rates 0.5"
    )
    assert (
        "|logistic|" in trials_output
        and "|squared|" in trials_output
        and trials_output.count("|true|") == 1
    )
    assert "|leak_free_features|1.0|0|0|0|" in run_cli(
        f"update-sites --input {delivery}"
    )

    run_cli("rollback", exit_code=1)
    assert "|occupancy|39|30|2024-07-10|" in run_cli("rollback --confirm")
