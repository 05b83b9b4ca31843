"""Column expressions for parsing CSV text stored in a string column.

Spark's CSV reader requires one schema for all files and does not expose line order or field counts.
Archived history files have varying schemas and starter grids are read by position, so both are
parsed with these expressions instead.

Fields are comma-separated and may be quoted, with embedded quotes escaped by doubling. A line break (LF or
CRLF) always ends the record, so an unclosed quote cannot consume the rest of a file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_CONTENT}"?+)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'
# Matches lines whose quoted fields contain no commas or quotes, so the quotes can simply be removed.
_SIMPLE_QUOTED_LINE = r'\A(?:(?:"[^",]*+"|[^",]*+)(?:,|\z))*+\z'


def csv_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, preserving order and removing a leading byte order mark."""
    without_bom = when(
        text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))
    ).otherwise(text)
    return array_remove(split(replace(without_bom, lit("\r\n"), lit("\n")), "\n"), "")


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields, without trimming whitespace."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    is_simple_line = ~line.contains('"') | line.rlike(_SIMPLE_QUOTED_LINE)
    return when(is_simple_line, split(replace(line, lit('"')), ",")).otherwise(
        transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
