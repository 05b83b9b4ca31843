"""Command-line interface with one subcommand per job, all operating on a single warehouse."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from goose_egg.ml.frozen import frozen_scorer
from goose_egg.ml.splits import split_train_test
from goose_egg.operators.board import Scorer
from goose_egg.operators.games import latest_completed_date
from goose_egg.plans import (
    consolidation,
    exchange,
    file_refresh,
    history,
    ledger,
    promotion,
    refresh,
    training,
)
from goose_egg.plans.dashboard import Dashboard
from goose_egg.plans.forecasts import revise_forecasts
from goose_egg.plans.publication import Publication
from goose_egg.session import build_session, temporary_tables
from goose_egg.sources import csv_tables
from goose_egg.sources.inputs import Inputs
from goose_egg.sources.warehouse import Warehouse
from goose_egg.streaming import history as history_stream
from goose_egg.streaming import landing, monitors

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 1 if a table health check or CSV line validation failed, else 0."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("goose_egg").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), arguments.warehouse)
    with temporary_tables(warehouse.spark):
        return arguments.run(warehouse, arguments) or 0


def _refresh(warehouse: Warehouse, arguments: Arguments) -> int:
    """Update the history, generate and grade predictions, and run the table health check."""
    inputs = Inputs(warehouse.spark, arguments.inputs)
    rates_df = (
        None if arguments.rebuild_rates else _load_rates_snapshot(warehouse, arguments)
    )
    is_recent = col("fetched_at") >= arguments.since if arguments.since else lit(True)
    if arguments.parsed:
        updates_df = inputs.read("boxscore_updates").filter(is_recent)
        return _health_exit_code(
            refresh.refresh_from_updates(
                warehouse, updates_df, rates_df, _read_initial_history(inputs)
            )
        )
    scoreboards_df = inputs.read("scoreboards").filter(is_recent)
    pages_df = inputs.read("boxscore_pages")
    return _health_exit_code(
        refresh.daily_refresh(
            warehouse, scoreboards_df, pages_df, rates_df, _read_initial_history(inputs)
        )
    )


def _rerate(warehouse: Warehouse, arguments: Arguments) -> None:
    """Apply the current team rates to the stored forecasts, and count changed forecasts by previous and new tier."""
    changed_df = revise_forecasts(
        warehouse,
        _load_rates_snapshot(warehouse, arguments),
        fill_missing=arguments.fill_missing,
    )
    changed_df.groupBy("previous_tier", "tier").count().orderBy(
        "previous_tier", "tier"
    ).show(100)


def _backfill(warehouse: Warehouse, arguments: Arguments) -> None:
    """Backfill the history from all fetched data for a date range."""
    inputs = Inputs(warehouse.spark, arguments.inputs)
    scoreboards_df = inputs.read("scoreboards")
    pages_df = inputs.read("boxscore_pages")
    history.backfill_history(
        warehouse, scoreboards_df, pages_df, arguments.start, arguments.end
    )


def _health(warehouse: Warehouse, _: Arguments) -> int:
    """Check that the dashboard's tables exist and are not empty."""
    return _health_exit_code(refresh.table_health(warehouse))


def _compact(warehouse: Warehouse, _: Arguments) -> None:
    """Compact every table by merging its patches into its base, to speed up reads."""
    warehouse.compact()


def _consolidate(warehouse: Warehouse, arguments: Arguments) -> None:
    """Merge games from all input sources into the history, and show row counts per source."""
    games_df = consolidation.consolidate_inputs(
        warehouse, Inputs(warehouse.spark, arguments.inputs)
    )
    games_df.groupBy("source").count().show()


def _refresh_files(warehouse: Warehouse, arguments: Arguments) -> int:
    """Merge a table of games into the CSV history, and write predictions, results and the training set as CSV."""
    games_df = Inputs(warehouse.spark, arguments.inputs).read(arguments.table)
    return _health_exit_code(
        file_refresh.refresh_files(warehouse, games_df, arguments.rates_csv)
    )


def _validate(warehouse: Warehouse, _: Arguments) -> None:
    """Validate the history into clean and quarantine tables, and count validation errors by type."""
    quarantined_df = history.validate_history(warehouse, warehouse.history.read())
    quarantined_df.select(explode("problems").alias("problem")).groupBy(
        "problem"
    ).count().show()


def _train(warehouse: Warehouse, arguments: Arguments) -> None:
    """Fit and save models on the stored results, and show their hold-out metrics."""
    if arguments.pseudo_label:
        name = training.PSEUDO_LABEL_MODEL
        labeled_df = training.with_pseudo_labels(warehouse.predictions.read())
        training.fit_on_split(
            warehouse,
            {name: training.PSEUDO_LABEL_LEARNER},
            split_train_test(labeled_df),
        )
        training.metrics_table(warehouse, name).read().show()
        return
    training.store_training_set(warehouse)
    training.compare_models(
        warehouse, {name: training.LEARNERS[name] for name in arguments.models}
    ).show()


def _tune(warehouse: Warehouse, arguments: Arguments) -> None:
    """Tune the random forest's depth by cross-validation and save the best model."""
    training.cross_validate_forest(
        warehouse, training.store_training_set(warehouse), arguments.depths
    ).show()


def _promote(warehouse: Warehouse, arguments: Arguments) -> None:
    """Retrain a tree model, export it to the warehouse's leaves table and rebuild the stored pick board with it."""
    input_leaves_df = _read_input_leaves(warehouse, arguments)
    if arguments.saved:
        leaves_df = promotion.promote_saved_model(
            warehouse, arguments.model, input_leaves_df
        )
    else:
        promote_fn = (
            promotion.promote_forest
            if arguments.model == "forest"
            else promotion.promote_boosted
        )
        leaves_df = promote_fn(
            warehouse,
            training.store_training_set(warehouse),
            input_leaves_df,
            arguments.trees,
        )
    promotion.rebuild_board(warehouse, arguments.model, input_leaves_df)
    print(f"Promoted {leaves_df.count()} leaves as {arguments.model}")


def _ledger(warehouse: Warehouse, arguments: Arguments) -> None:
    """Process outstanding run dates, store their forecasts, and show graded games and hits per confidence label."""
    inputs = Inputs(warehouse.spark, arguments.inputs)
    scorer = _load_scorer(warehouse, arguments)
    updates_df = inputs.read("boxscore_updates")
    forecasts_df = ledger.run_ledger(
        warehouse, updates_df, scorer, arguments.through, _read_initial_history(inputs)
    )
    forecasts_df.filter("run_date = game_date").groupBy("confidence").sum(
        "graded_games", "hits"
    ).show()


def _publish(warehouse: Warehouse, arguments: Arguments) -> int:
    """Publish tables as CSV at stable paths under <folder>/current."""
    tables = {
        name: exchange.rows_to_export(warehouse, name) for name in arguments.tables
    }
    return _health_exit_code(
        Publication(warehouse.spark, arguments.folder).publish(tables)
    )


def _import_rates(warehouse: Warehouse, arguments: Arguments) -> int:
    """Import a manually maintained CSV file of team rates and show rejected lines; exit with 1 if there are any."""
    exchange.import_team_rates(warehouse, arguments.path)
    rejects_table = warehouse.table(exchange.RATE_REJECTS)
    rejects_table.read().orderBy("file_name", "line_no").show(truncate=False)
    return int(rejects_table.row_count() > 0)


def _report(warehouse: Warehouse, arguments: Arguments) -> None:
    """Show dashboard panels for one day."""
    report_date = arguments.day or latest_completed_date(warehouse.results.read())
    dashboard = Dashboard(
        warehouse,
        _load_scorer(warehouse, arguments),
        report_date,
        arguments.high_tier,
        arguments.settled,
    )
    if arguments.publish:
        dashboard.publish()
    for panel in arguments.panels:
        print(f"{panel} ({report_date})")
        getattr(dashboard, panel)().show(arguments.rows, truncate=False)


def _import_history(warehouse: Warehouse, arguments: Arguments) -> None:
    """Import history CSV files, and seed the history from them if there is none yet."""
    games_df = exchange.import_history_folder(warehouse, arguments.path)
    history.seed_history(
        warehouse, games_df.withColumn("game_id", lit(None).cast("long"))
    )


def _import_grids(warehouse: Warehouse, arguments: Arguments) -> None:
    """Overwrite the starters table from CSV grids of projected starters."""
    exchange.import_grid_folder(warehouse, arguments.path)
    exchange.store_projected_starters(
        warehouse, exchange.read_grid_folder(warehouse.spark, arguments.path)
    )


def _export(warehouse: Warehouse, arguments: Arguments) -> None:
    """Export a table as CSV files and print the output directory."""
    print(exchange.export_table(warehouse, arguments.table))


def _query(warehouse: Warehouse, arguments: Arguments) -> None:
    """Run a predefined query on the inputs and store its result in the table query_<name>."""
    query = arguments.query
    warehouse.table(f"query_{query.__name__}").replace(
        query(warehouse.spark, arguments.inputs)
    ).show()


def _stream(warehouse: Warehouse, arguments: Arguments) -> None:
    """Incrementally update tables as new files arrive in an input table's directory."""
    inputs = Inputs(warehouse.spark, arguments.inputs)
    trigger_interval = arguments.every

    def read_stream(table_name: str = "boxscore_updates") -> DataFrame:
        return inputs.stream(table_name, arguments.files_per_batch)

    def build_views() -> list[history_stream.ViewUpdater]:
        rates_df = _load_rates_snapshot(warehouse, arguments)
        forecast_views = [
            history_stream.predictions_view(rates_df),
            history_stream.results_view(rates_df),
        ]
        return [
            *forecast_views,
            history_stream.team_rates_view,
            history_stream.daily_record_view,
        ]

    match arguments.name:
        case "history":
            history_stream.run_history_stream(
                warehouse,
                read_stream(),
                build_views(),
                _read_initial_history(inputs),
                trigger_interval,
            )
        case "board":
            artifacts = (
                warehouse.model(arguments.model),
                warehouse.table(promotion.LEAVES_TABLE),
            )
            model_version = f"{arguments.model} {[artifact.current().number for artifact in artifacts]}"
            rates_df = _load_rates_snapshot(warehouse, arguments)
            scorer = _load_scorer(warehouse, arguments)
            board_view = history_stream.build_pick_board_view(
                rates_df, scorer, model_version
            )
            payload_streams = read_stream("scoreboards"), read_stream("boxscore_pages")
            history_stream.run_payload_streams(
                warehouse,
                *payload_streams,
                inputs.read("boxscores"),
                [*build_views(), board_view],
                trigger_interval,
            )
        case "pages":
            landing.follow_pages(
                warehouse,
                read_stream("scoreboards"),
                read_stream("boxscore_pages"),
                trigger_interval,
            )
        case "grids":
            landing.run_starter_grid_stream(
                warehouse, read_stream("starter_grids"), trigger_interval
            )
        case "picks":
            scorer = _load_scorer(warehouse, arguments)
            monitors.publish_picks(
                warehouse,
                read_stream(),
                _load_rates_snapshot(warehouse, arguments),
                scorer,
                trigger_interval,
            )
        case "settlement":
            monitors.track_settlement(warehouse, read_stream(), trigger_interval)
        case "activity":
            monitors.track_activity(warehouse, read_stream(), trigger_interval)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name("goose_egg.queries.{}:{}".format(*name.split(".")))
    except (ImportError, AttributeError, IndexError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from error


def _read_initial_history(inputs: Inputs) -> DataFrame | None:
    """Read the games that seed a new warehouse's history, or return None if the inputs have none."""
    return inputs.read("boxscores") if inputs.has("boxscores") else None


def _load_rates_snapshot(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Load team rates from the CSV file if given, falling back to the last import and then the input table."""
    if arguments.rates_csv:
        return csv_tables.read_csv(
            warehouse.spark, arguments.rates_csv, csv_tables.TEAM_RATES
        )
    rates_table = warehouse.table(exchange.IMPORTED_RATES)
    return (
        rates_table.read()
        if rates_table.exists()
        else Inputs(warehouse.spark, arguments.inputs).read("team_rates")
    )


def _read_input_leaves(warehouse: Warehouse, arguments: Arguments) -> DataFrame | None:
    inputs = Inputs(warehouse.spark, arguments.inputs)
    return (
        inputs.read("model_leaves")
        if arguments.inputs and inputs.has("model_leaves")
        else None
    )


def _load_scorer(warehouse: Warehouse, arguments: Arguments) -> Scorer:
    """Load the named model's scorer, preferring the promoted model, then the saved one, then the frozen input model."""
    name = arguments.model
    input_leaves_df = _read_input_leaves(warehouse, arguments)
    if promotion.is_promoted(warehouse, name):
        return frozen_scorer(promotion.read_current_leaves(warehouse), name)
    if warehouse.model(name).exists() or input_leaves_df is None:
        return training.load_model(warehouse.model(name)).score
    return frozen_scorer(input_leaves_df, name)


def _health_exit_code(health_df: DataFrame) -> int:
    health_df.show()
    return 0 if health_df.first().passed else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="goose-egg", description="Forecast scoreless first innings."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder for tables, models, exports and checkpoints",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Warehouse, Arguments], int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    inputs_help = "folder of the landed input tables"
    rates_help = "CSV snapshot of team rates to use in place of the input table"

    subparser = add_command("refresh", _refresh)
    subparser.add_argument("--inputs", required=True, help=inputs_help)
    subparser.add_argument(
        "--parsed",
        action="store_true",
        help="merge boxscore_updates instead of parsing pages",
    )
    subparser.add_argument(
        "--since", type=date.fromisoformat, help="skip what was fetched before this day"
    )
    rates_group = subparser.add_mutually_exclusive_group()
    rates_group.add_argument("--rates-csv", help=rates_help)
    rates_group.add_argument(
        "--rebuild-rates",
        action="store_true",
        help="predict from rates over the updated history",
    )

    subparser = add_command("rerate", _rerate)
    subparser.add_argument("--inputs", required=True, help=inputs_help)
    subparser.add_argument("--rates-csv", help=rates_help)
    subparser.add_argument(
        "--fill-missing",
        action="store_true",
        help="rate unrated teams by their completed games",
    )

    subparser = add_command("backfill", _backfill)
    subparser.add_argument("--inputs", required=True, help=inputs_help)
    subparser.add_argument("start", type=date.fromisoformat)
    subparser.add_argument("end", type=date.fromisoformat)

    subparser = add_command("refresh-files", _refresh_files)
    subparser.add_argument("--inputs", required=True, help=inputs_help)
    subparser.add_argument(
        "--table", choices=["boxscores", "boxscore_updates"], default="boxscore_updates"
    )
    subparser.add_argument(
        "--rates-csv", required=True, help="CSV snapshot of team rates"
    )

    add_command("consolidate", _consolidate).add_argument(
        "--inputs", required=True, help=inputs_help
    )
    add_command("compact", _compact)
    add_command("health", _health)
    add_command("validate", _validate)

    subparser = add_command("train", _train).add_mutually_exclusive_group()
    subparser.add_argument(
        "--pseudo-label",
        action="store_true",
        help='learn "probability 50 or more" from predictions',
    )
    subparser.add_argument(
        "--models",
        nargs="+",
        choices=list(training.LEARNERS),
        default=list(training.LEARNERS),
    )

    add_command("tune", _tune).add_argument(
        "--depths", nargs="+", type=int, default=[4, 8, 12]
    )

    subparser = add_command("promote", _promote)
    subparser.add_argument("model", choices=["forest", "boosted"])
    subparser.add_argument(
        "--inputs",
        help="where to find the supplied leaves, of which the other models are kept",
    )
    subparser.add_argument("--trees", type=int, default=100)
    subparser.add_argument(
        "--saved",
        action="store_true",
        help="freeze the model that train or tune has saved",
    )

    subparser = add_command("ledger", _ledger)
    subparser.add_argument("--inputs", required=True, help=inputs_help)
    subparser.add_argument(
        "--through",
        type=date.fromisoformat,
        help="the last day to run; it must have landed in full",
    )
    subparser.add_argument("--model", default="forest")

    subparser = add_command("publish", _publish)
    subparser.add_argument("folder")
    subparser.add_argument(
        "--tables",
        nargs="+",
        choices=list(exchange.EXPORTS),
        default=refresh.DASHBOARD_TABLES,
    )

    subparser = add_command("report", _report)
    subparser.add_argument(
        "--panels", nargs="+", choices=Dashboard.PANELS, default=Dashboard.PANELS
    )
    subparser.add_argument(
        "--day",
        type=date.fromisoformat,
        help="default: the last day with a known first inning",
    )
    subparser.add_argument("--model", default="forest")
    subparser.add_argument(
        "--inputs", help="where to find the frozen model if none has been trained"
    )
    subparser.add_argument("--high-tier", action="store_true", help="only tiers 3 to 5")
    subparser.add_argument(
        "--settled", action="store_true", help="leave out pending games"
    )
    subparser.add_argument(
        "--publish", action="store_true", help="also store the dashboard as tables"
    )
    subparser.add_argument(
        "--rows", type=int, default=30, help="how many rows of each panel to print"
    )

    add_command("import-history", _import_history).add_argument(
        "path", help="a CSV file or a folder of them"
    )
    add_command("import-grids", _import_grids).add_argument(
        "path", help="a CSV file or a folder of them"
    )
    add_command("import-rates", _import_rates).add_argument(
        "path", help="a CSV file or a folder of them"
    )
    add_command("export", _export).add_argument("table", choices=list(exchange.EXPORTS))

    subparser = add_command("query", _query)
    subparser.add_argument(
        "query",
        type=_find_query,
        help="module and function, such as dashboard.best_bets",
    )
    subparser.add_argument("--inputs", required=True, help=inputs_help)

    subparser = add_command("stream", _stream)
    subparser.add_argument(
        "name",
        choices=[
            "history",
            "board",
            "pages",
            "grids",
            "picks",
            "settlement",
            "activity",
        ],
    )
    subparser.add_argument("--inputs", required=True, help=inputs_help)
    subparser.add_argument(
        "--every", help='keep running and look for files this often, such as "1 minute"'
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument("--rates-csv", help=rates_help)
    subparser.add_argument("--model", default="forest")
    return parser
