"""Column expressions for cleaning text from pages and CSV files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    get,
    lit,
    ltrim,
    nullif,
    regexp_replace,
    substring_index,
    when,
)

# All Unicode whitespace characters, including the no-break space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Regex equivalent of WHITE_SPACE.
SPACE_PATTERN = r"\p{IsWhite_Space}"


def strip_text(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, not just ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def digits_only(text: Column) -> Column:
    """Parse a string's digits as an integer ("3Winner" gives 3), returning null if there are none or on overflow."""
    return empty_to_null(regexp_replace(text, "[^0-9]+", "")).try_cast("int")


def whole_number(text: Column) -> Column:
    """Parse the integer part of a string such as "4" or "4.0", returning null for other formats."""
    return when(
        text.rlike(r"\A[0-9]{1,9}(?:\.[0-9]+)?\z"),
        substring_index(text, ".", 1).try_cast("int"),
    )


def overall_record(text: Column) -> Column:
    """The season record in "12-9, 7-3 Home": the text before the first comma."""
    return empty_to_null(substring_index(text, ",", 1))


def linescore_cell(text: Column) -> Column:
    """Normalize a line-score entry to an inning cell: its digits, or "0" for placeholders such as "X" and "-"."""
    return when(text.rlike(r"\A0*[1-9][0-9]*\z"), ltrim(text, lit("0"))).otherwise("0")


def header_index(headers: Column, name: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in ``headers``, or -1 if not found."""
    return (array_position(headers, name) - 1).cast("int")


def cell_by_header(headers: Column, cells: Column, name: Column) -> Column:
    """Return the cell under the first header equal to ``name``, or null if the header or cell is missing."""
    return get(cells, header_index(headers, name))
