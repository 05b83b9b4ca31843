"""In-process tests for the command-line interface."""

import pytest

from goose_egg.cli import main
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(*args, root=warehouse.root):
        return main(["--warehouse", root, *args]), capsys.readouterr().out

    return run_command


def test_daily_workflow_end_to_end(run, warehouse, awkward_dir):
    exit_code, output = run("health")
    assert exit_code == 1
    assert "missing" in output
    assert run("refresh", "--inputs", awkward_dir)[0] == 0
    assert (
        "Win Rate"
        in run(
            "report", "--inputs", awkward_dir, "--panels", "slate", "cumulative_record"
        )[1]
    )
    assert "same_team" in run("validate")[1]
    assert "pseudo_label" in run("train", "--pseudo-label")[1]
    assert "accuracy" in run("train", "--models", "logistic")[1]
    _, output = run(
        "report",
        "--model",
        "logistic",
        "--day",
        "2025-06-02",
        "--high-tier",
        "--panels",
        "status",
    )
    assert "on_track" in output


def test_runs_query_by_name(run, warehouse, awkward_dir):
    assert (
        "batting_pct" in run("query", "teams.team_counts", "--inputs", awkward_dir)[1]
    )
    assert warehouse.table("query_team_counts").exists()
    for invalid_name in ("teams", "teams.nothing", "nothing.team_counts"):
        with pytest.raises(SystemExit):
            run("query", invalid_name, "--inputs", awkward_dir)


def test_exports_can_seed_new_warehouse(
    run, spark, warehouse, awkward_dir, empty_dir, tmp_path
):
    run("refresh", "--inputs", awkward_dir, "--parsed", "--rebuild-rates")
    history_csv, rates_csv = (
        run("export", table)[1].strip() for table in ("boxscores", "team_rates")
    )
    new_warehouse = type(warehouse)(spark, str(tmp_path / "other"))
    run("import-history", history_csv, root=new_warehouse.root)
    assert (
        run(
            "refresh",
            "--inputs",
            empty_dir,
            "--rates-csv",
            rates_csv,
            root=new_warehouse.root,
        )[0]
        == 0
    )
    assert_same_rows(new_warehouse.predictions.read(), warehouse.predictions.read())


def test_backfill_then_stream_populates_dashboard_tables(run, warehouse, awkward_dir):
    run("backfill", "--inputs", awkward_dir, "2024-01-01", "2024-12-31")
    assert set(
        collect_tuples(
            warehouse.history.read().selectExpr("date_format(game_date, 'yyyy-MM')")
        )
    ) == {("2024-02",)}
    run("stream", "history", "--inputs", awkward_dir)
    assert run("health")[0] == 0
    results = warehouse.results.read()
    run("compact")
    assert len(warehouse.history.current().parts) == 1
    assert_same_rows(warehouse.results.read(), results)


def test_refresh_since_skips_older_fetches(run, warehouse, awkward_dir):
    run("refresh", "--inputs", awkward_dir, "--since", "2025-06-01")
    assert warehouse.history.read().filter("fetch_id IS NOT NULL").isEmpty()


def test_report_uses_promoted_model_and_publish_writes_tables(
    run, warehouse, awkward_dir, tmp_path
):
    run("refresh", "--inputs", awkward_dir)
    assert (
        "leaves as forest"
        in run("promote", "forest", "--trees", "3", "--inputs", awkward_dir)[1]
    )
    assert "model_pick" in run("report", "--panels", "slate")[1]
    assert run("publish", str(tmp_path / "site"))[0] == 0
    assert any((tmp_path / "site" / "current" / "results").glob("*.csv"))


def test_import_rates_updates_snapshot_and_fails_on_malformed_rows(
    run, warehouse, awkward_dir, tmp_path
):
    # Synthetic rates with one malformed row.
    (tmp_path / "rates.csv").write_text(
        "Team,NRFI_Batting_Rate,NRFI_Pitching_Rate\nOwls,12.5,1\nBears,71.5%,2\n"
    )
    exit_code, output = run("import-rates", str(tmp_path / "rates.csv"))
    assert exit_code == 1 and "Bears,71.5%,2" in output
    run("refresh", "--inputs", awkward_dir, "--parsed")
    assert set(collect_tuples(warehouse.predictions.read(), "away_batting_rate")) == {
        (12.5,),
        (50.0,),
    }


def test_rerate_updates_stored_forecasts_without_refresh(
    run, warehouse, awkward_dir, tmp_path
):
    (tmp_path / "rates.csv").write_text(
        "Team,NRFI_Batting_Rate,NRFI_Pitching_Rate\nOwls,12.5,1\n"
    )
    run("refresh", "--inputs", awkward_dir, "--parsed")
    assert (
        "previous_tier"
        in run(
            "rerate",
            "--inputs",
            awkward_dir,
            "--rates-csv",
            str(tmp_path / "rates.csv"),
        )[1]
    )
    assert set(collect_tuples(warehouse.predictions.read(), "away_batting_rate")) == {
        (12.5,),
        (50.0,),
    }


def test_ledger_reports_hit_totals(run, sample_dir):
    assert (
        "sum(hits)"
        in run("ledger", "--inputs", sample_dir, "--through", "2025-08-12")[1]
    )
