"""Extract the games listed in raw scoreboard payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    lit,
    posexplode,
    regexp_replace,
    to_json,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_GAME_ID_PATTERN = r"\A[0-9]{1,18}\z"


def parse_scoreboard_entries(scoreboards: DataFrame) -> DataFrame:
    """Return one row per element of each ``events`` array, plus one row per malformed payload.

    ``event_no`` is the element's 1-based position. Valid elements have their ID as a string
    (``event_id``) and as a number (``game_id``). Invalid rows have a ``reason`` instead: "bad_id",
    or "bad_scoreboard" with ``event_no`` 0. The date is always the requested date.
    """
    passthrough_cols = [name for name in scoreboards.columns if name != "body"]
    body = col("body")
    is_readable = col("readable")
    # Mask escaped quotes so that a string element cannot be parsed as a JSON object.
    sanitized_body = regexp_replace(body, r'\\(?:\\|"|u0022)', "_")
    parsed_events = from_json(
        sanitized_body, "events array<string>", _STRICT_JSON_OPTIONS
    )["events"]
    events = when(is_readable, parsed_events).otherwise(array(lit(None)))
    entries_df = (
        scoreboards.withColumn("readable", _is_json_object(body))
        .select(
            *passthrough_cols,
            is_readable,
            posexplode(events).alias("position", "event"),
        )
        .withColumn("id", from_json("event", "id string", _STRICT_JSON_OPTIONS)["id"])
    )
    event_id = when(col("id").rlike(_GAME_ID_PATTERN), col("id"))
    return entries_df.select(
        *passthrough_cols,
        when(is_readable, col("position") + 1).otherwise(0).alias("event_no"),
        event_id.alias("event_id"),
        event_id.cast("long").alias("game_id"),
        when(~is_readable, "bad_scoreboard")
        .when(event_id.isNull(), "bad_id")
        .alias("reason"),
    )


def extract_listed_games(scoreboards: DataFrame) -> DataFrame:
    """Return the valid rows of :func:`parse_scoreboard_entries`. Repeated listings are not deduplicated."""
    return (
        parse_scoreboard_entries(scoreboards)
        .filter(col("event_id").isNotNull())
        .drop("reason")
    )


def _is_json_object(body: Column) -> Column:
    """Check whether the entire text is a single JSON object.

    ``from_json`` ignores trailing text after the first value, so the body is wrapped in an object
    with a final sentinel field that is parsed only if everything before it is valid.
    """
    wrapped = concat(lit('{"values":['), body, lit('],"complete":true}'))
    parsed = from_json(
        wrapped, "values array<struct<>>, complete boolean", _STRICT_JSON_OPTIONS
    )
    is_single_value = to_json(parsed) == '{"values":[{}],"complete":true}'
    return is_single_value.eqNullSafe(True)
