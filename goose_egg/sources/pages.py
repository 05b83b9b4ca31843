"""Parse raw game pages into teams, records, scores and inning cells."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrow_udf,
    col,
    get,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from goose_egg.functions.innings import PENDING
from goose_egg.functions.text import (
    cell_by_header,
    digits_only,
    linescore_cell,
    overall_record,
    strip_text,
)
from goose_egg.schemas import GAME_HEADER_COLUMNS, INNINGS, SIDES
from goose_egg.sources import page_scan

# Serialize the module with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(page_scan)

STATUS_OK = "ok"

_STRING_LIST_TYPE = pa.list_(pa.string())
_SCAN_RESULT_TYPE = pa.struct(
    {
        "teams": _STRING_LIST_TYPE,
        "records": _STRING_LIST_TYPE,
        "scores": _STRING_LIST_TYPE,
        "headers": _STRING_LIST_TYPE,
        "rows": pa.list_(_STRING_LIST_TYPE),
    }
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with a ``status``, the game header and the 18 inning cells.

    ``status`` is "no_teams" unless both teams are named, "one_score" if only one side has a score
    element, and otherwise "ok". The header is null unless the status is "ok". Innings that the
    page does not show yet are "Pending"; all innings are null if the line score is malformed.

    Pages are parsed in the stage that reads them, so only the small parsed rows are ever shuffled.
    """
    passthrough_cols = [name for name in pages.columns if name != "html"]
    extracted_df = pages.select(
        *passthrough_cols, _scan(col("html")).alias("scan")
    ).select(*passthrough_cols, "scan.*")
    extracted_df = extracted_df.withColumns(
        {name: transform(name, strip_text) for name in ("teams", "records", "headers")}
    )
    parsed_df = extracted_df.withColumns(
        {"status": _build_status_column(), "innings": _build_innings_column()}
    ).withColumns(_build_header_columns())
    inning_exprs = [
        f"innings[{inning - 1}][{side_index}] AS {side}_{inning}"
        for side_index, side in enumerate(SIDES)
        for inning in INNINGS
    ]
    return parsed_df.selectExpr(
        *passthrough_cols, "status", *GAME_HEADER_COLUMNS, *inning_exprs
    )


def _scan(html: Column) -> Column:
    def scan_pages(batch: pa.Array) -> pa.Array:
        return pa.array(
            [page_scan.scan_page(page.as_py()) for page in batch], _SCAN_RESULT_TYPE
        )

    return arrow_udf(scan_pages, from_arrow_type(_SCAN_RESULT_TYPE))(html)


def _build_status_column() -> Column:
    named_team_count = size(array_remove("teams", ""))
    return (
        when(named_team_count < 2, "no_teams")
        .when(size("scores") == 1, "one_score")
        .otherwise(STATUS_OK)
    )


def _build_header_columns() -> dict[str, Column]:
    is_valid = col("status") == STATUS_OK
    header_cols = {}
    for side_index, side in enumerate(SIDES):
        header_cols[f"{side}_team"] = when(is_valid, get("teams", side_index))
        header_cols[f"{side}_record"] = when(
            is_valid, overall_record(get("records", side_index))
        )
        header_cols[f"{side}_score"] = when(
            is_valid, digits_only(get("scores", side_index))
        )
    return header_cols


def _build_innings_column() -> Column:
    """Build an array of nine (away, home) cell pairs. An inning is pending unless both halves are present."""
    headers = col("headers")

    def extract_half_innings(inning: Column) -> Column:
        return array_compact(
            transform("rows", lambda row: cell_by_header(headers, row, inning))
        )

    def parse_half_innings(half_innings: Column) -> Column:
        runs = transform(transform(half_innings, strip_text), linescore_cell)
        return when(size(half_innings) == len(SIDES), runs).otherwise(
            lit([PENDING, PENDING])
        )

    inning_labels = lit([str(inning) for inning in INNINGS])
    return when(
        headers.isNotNull(),
        transform(transform(inning_labels, extract_half_innings), parse_half_innings),
    )
