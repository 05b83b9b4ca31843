"""Column expressions for parsing the cells of a projected-starter grid."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from goose_egg.functions.text import SPACE_PATTERN, empty_to_null, strip_text

_DAY_HEADER_PATTERN = rf"(?i)\A{SPACE_PATTERN}*(?:mon|tue|wed|thu|fri|sat|sun){SPACE_PATTERN}+([0-9]{{1,2}})/([0-9]{{1,2}}){SPACE_PATTERN}*\z"


def parse_header_date(header: Column, year: Column) -> Column:
    """Parse a header such as "Mon 6/2" as a date in ``year``, or null if invalid. The weekday is not validated."""
    month_and_day = regexp_replace(header, _DAY_HEADER_PATTERN, "$1-$2")
    return when(
        header.rlike(_DAY_HEADER_PATTERN),
        concat_ws("-", year, month_and_day).try_cast("date"),
    )


def parse_pitcher(cell: Column) -> dict[str, Column]:
    """Parse ``pitcher_name`` and ``throws`` from a trimmed cell such as "A. Name (R)".

    Both are null if the cell has no opening parenthesis ("OFF DAY", "TBD"). With more than one, the
    throwing hand is ambiguous, so the whole cell is used as the name.
    """
    paren_count = octet_length(cell) - octet_length(replace(cell, lit("(")))
    name = strip_text(substring_index(cell, "(", 1))
    throwing_hand = strip_text(replace(substring_index(cell, "(", -1), lit(")")))
    return {
        "pitcher_name": when(paren_count == 1, empty_to_null(name)).when(
            paren_count > 1, cell
        ),
        "throws": when(paren_count == 1, empty_to_null(throwing_hand)),
    }


def parse_pitcher_stats(cell: Column) -> dict[str, Column]:
    """Parse ``record`` and ``era`` from a cell such as "2-1 3.10 ERA". Both are null for other formats."""
    stats_text = when(cell.contains("ERA"), replace(cell, lit("ERA")))
    non_space = rf"[^{SPACE_PATTERN}]"
    record = regexp_extract(
        stats_text,
        rf"\A{SPACE_PATTERN}*+({non_space}++){SPACE_PATTERN}++{non_space}",
        1,
    )
    era = regexp_extract(
        stats_text,
        rf"\A{SPACE_PATTERN}*+{non_space}++{SPACE_PATTERN}++([0-9]++(?:\.[0-9]++)?+)(?!{non_space})",
        1,
    )
    return {
        "record": empty_to_null(record),
        "era": empty_to_null(era).try_cast("double"),
    }
