"""Parsing of archived history files, whose columns and column order differ from file to file.

``files_df`` has one row per file: ``csv_text`` holds the contents, and all other columns identify the file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from goose_egg.functions.csv_text import csv_fields, csv_lines
from goose_egg.functions.dates import iso_date
from goose_egg.functions.text import header_index, whole_number
from goose_egg.schemas import DATE, INT
from goose_egg.sources.csv_tables import HISTORY_FILE
from goose_egg.sources.text_files import read_data_lines

# Columns required to compute rates and grade predictions from a file's games.
REQUIRED_HEADERS = [
    HISTORY_FILE[name].header
    for name in ("game_date", "away_team", "home_team", "away_1", "home_1")
]
# Inferred column types, from narrowest to widest.
INFERRED_TYPES = ["empty", "integer", "decimal", "text"]

_CONVERTERS_BY_TYPE = {DATE: iso_date, INT: whole_number}


def parse_history_files(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per data line, mapping fields to the history schema by header name.

    ``reason`` is null for a valid line, otherwise "field_count", "missing_team" or "bad_date". Only
    invalid lines keep their raw text in ``line``; ``line_no`` numbers a file's data lines from 1.
    """
    id_columns = _get_file_id_columns(files_df)
    return _parse_lines(_split_files(files_df), id_columns).filter(
        col("line_no").isNotNull()
    )


def parse_history_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Parse a directory of files of any size like :func:`parse_history_files`, identifying each by ``file_name``."""
    return _map_fields_to_columns(
        read_data_lines(spark, directory, lambda header: _layout(csv_fields(header))),
        ["file_name"],
    )


def check_file_health(files_df: DataFrame) -> DataFrame:
    """Return each file's status ("missing", "empty", "missing_column" or "ok") and line counts."""
    first_missing = get(array_except(lit(REQUIRED_HEADERS), "header"), 0)
    status = (
        when(col("lines").isNull(), "missing")
        .when(size("lines") <= 1, "empty")
        .when(first_missing.isNotNull(), "missing_column")
        .otherwise("ok")
    )
    status_df = _split_files(files_df).withColumn("status", status)
    status_df = status_df.withColumn(
        "first_missing", when(col("status") == "missing_column", first_missing)
    )
    group_columns = [*_get_file_id_columns(files_df), "status", "first_missing"]
    is_valid = col("line_no").isNotNull() & col("reason").isNull()
    return (
        _parse_lines(status_df, group_columns)
        .groupBy(*group_columns)
        .agg(
            count("line_no").alias("data_lines"),
            count_if(is_valid).alias("valid_lines"),
        )
    )


def infer_schemas(files_df: DataFrame) -> DataFrame:
    """Infer each file's column types, and count files and non-empty values per column name and type.

    A single "Pending" widens a column to text, which is why the history uses an explicit schema.
    """
    id_columns = _get_file_id_columns(files_df)
    fields_df = (
        _split_files(files_df)
        .select(
            *id_columns, "header", posexplode_outer("lines").alias("line_no", "line")
        )
        .withColumn("fields", csv_fields(col("line")))
        .select(
            *id_columns,
            "header",
            "line_no",
            posexplode(when(size("fields") == size("header"), col("fields"))).alias(
                "column_no", "field"
            ),
        )
    )
    field = col("field")
    # Treat the header line as an empty value, so that a column without values is still reported.
    type_index = (
        when((col("line_no") == 0) | (field == ""), INFERRED_TYPES.index("empty"))
        .when(field.rlike(r"\A-?[0-9]+\z"), INFERRED_TYPES.index("integer"))
        .when(field.rlike(r"\A-?[0-9]+\.[0-9]+\z"), INFERRED_TYPES.index("decimal"))
        .otherwise(INFERRED_TYPES.index("text"))
    )
    column_types_df = (
        fields_df.withColumns(
            {"column_name": get("header", "column_no"), "type_no": type_index}
        )
        .groupBy(*id_columns, "column_no", "column_name")
        .agg(
            F.max("type_no").alias("widest"),
            count_if(col("type_no") > 0).alias("values"),
        )
    )
    return column_types_df.groupBy(
        "column_name", get(lit(INFERRED_TYPES), "widest").alias("inferred_type")
    ).agg(
        count_distinct(*id_columns).alias("file_count"),
        F.sum("values").alias("value_count"),
    )


def _get_file_id_columns(files_df: DataFrame) -> list[str]:
    return [name for name in files_df.columns if name != "csv_text"]


def _split_files(files_df: DataFrame) -> DataFrame:
    split_df = files_df.select(
        *_get_file_id_columns(files_df), csv_lines(col("csv_text")).alias("lines")
    )
    return split_df.withColumn("header", csv_fields(get("lines", 0)))


def _parse_lines(split_df: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Parse the data lines of split files. A file with no data lines yields one row with a null ``line_no``."""
    layout_df = split_df.select(
        *passthrough_columns,
        *_layout(col("header")),
        F.slice("lines", 2, array_size("lines")).alias("data"),
    )
    lines_df = layout_df.select(
        *passthrough_columns,
        "width",
        "places",
        posexplode_outer("data").alias("position", "line"),
    )
    return _map_fields_to_columns(
        lines_df.withColumn("line_no", col("position") + 1), passthrough_columns
    )


def _layout(header: Column) -> list[Column]:
    """Return the header's field count (``width``) and the index of each history column in it (``places``)."""
    header_names = lit([column.header for column in HISTORY_FILE.values()])
    # The outer lambda keeps Spark from re-splitting the header for every name.
    indices = transform(
        array(header),
        lambda fields: transform(header_names, lambda name: header_index(fields, name)),
    )
    return [size(header).alias("width"), indices[0].alias("places")]


def _map_fields_to_columns(
    lines_df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    # The explode blocks predicate pushdown, which would otherwise repeat the split for every filtered field.
    fields_df = lines_df.withColumn("fields", explode(array(csv_fields(col("line")))))
    raw_df = fields_df.selectExpr(
        *passthrough_columns,
        "line_no",
        "line",
        "size(fields) = width AS fits_header",
        *(
            f"nullif(get(fields, get(places, {index})), '') AS {name}"
            for index, name in enumerate(HISTORY_FILE)
        ),
    )
    typed_df = raw_df.withColumns(
        {
            name: _CONVERTERS_BY_TYPE[data_type](col(name))
            for name, (_, data_type) in HISTORY_FILE.items()
            if data_type in _CONVERTERS_BY_TYPE
        }
    )
    reason = (
        when(~col("fits_header"), "field_count")
        .when(col("away_team").isNull() | col("home_team").isNull(), "missing_team")
        .when(col("game_date").isNull(), "bad_date")
    )
    return typed_df.withColumns(
        {"reason": reason, "line": when(reason.isNotNull(), col("line"))}
    ).drop("fits_header")
