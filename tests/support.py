"""Helpers for building small test inputs and comparing results."""

import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, udf
from pyspark.sql.pandas.types import to_arrow_schema

from goose_egg.sources.inputs import SCHEMAS


def game(game_id, day, away, home, away_1="0", home_1="0", **other):
    """Build a box score row. ``day`` is an ISO date string or a date."""
    game_date = date.fromisoformat(day) if isinstance(day, str) else day
    team_fields = {
        "away_team": away,
        "home_team": home,
        "away_1": away_1,
        "home_1": home_1,
    }
    return {"game_id": game_id, "game_date": game_date, **team_fields, **other}


def fetched(fetch_id, row, at=datetime(2025, 4, 5, 6)):
    """Return the box score row with a fetch ID and timestamp added."""
    return {"fetch_id": fetch_id, "fetched_at": at, **row}


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def frame(spark, table, rows):
    """Create a DataFrame from dicts using an input table's schema. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(data_dir, tables):
    """Write every input table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def append_stream_file(data_dir, table, rows):
    """Add a Parquet file to a streaming table's source directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def read_dicts(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def collect_dicts(df: DataFrame):
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns):
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each of ``values`` and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [
        row[1]
        for row in sorted(
            df.select("n", function(col("value"))).collect(), key=lambda row: row[0]
        )
    ]


def run_duckdb_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same columns and rows, ignoring order. Floats are compared with a tolerance."""
    actual, expected = (
        collect_dicts(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not expected:
        return
    columns = sorted(expected[0])
    assert sorted(actual[0]) == columns
    actual, expected = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame):
    """Execute ``df`` and return its physical plan as text, omitting the initial AQE plans of it and its subqueries."""
    df.collect()
    plan_lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().split("\n"):
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is None or depth < skip_depth:
            skip_depth = depth if "== Initial Plan ==" in line else None
        if line == "+- == Initial Plan ==":
            break
        if skip_depth is None:
            plan_lines.append(line)
    return "\n".join(plan_lines)


def sum_plan_metric(df: DataFrame, metric):
    """Execute ``df`` and sum a metric over all operators in its physical plan, including subqueries."""

    def sum_subtree(node):
        node_metric = node.metrics().get(metric)
        children = [
            nodes.apply(i)
            for nodes in (node.children(), node.subqueries())
            for i in range(nodes.size())
        ]
        if node.nodeName() == "AdaptiveSparkPlan":
            children.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            children.append(node.plan())
        return (node_metric.get().value() if node_metric.isDefined() else 0) + sum(
            map(sum_subtree, children)
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def with_read_counter(df: DataFrame, accumulator):
    """Return the same rows, incrementing ``accumulator`` each time a job reads one."""
    return df.where(
        udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
    )


def _sort_key(row):
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
