"""Parse projected-starter grids, which have one column per date and a five-line block per team and game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    transform,
    when,
    year,
)

from goose_egg.functions.csv_text import csv_fields, csv_lines
from goose_egg.functions.starters import parse_header_date
from goose_egg.functions.text import empty_to_null, strip_text

# Output column for each line of a block, from top to bottom.
BLOCK_COLUMNS = [
    "pitcher_cell",
    "game_cell",
    "stats_cell",
    "opp_batting",
    "opp_pitcher",
]


def parse_grid_blocks(grids: DataFrame) -> DataFrame:
    """Return one row per grid, complete block and date column, with the block's five cells for that date.

    ``grids`` has ``grid_id``, ``received_at`` and the full file contents in ``csv_text``. Headers omit
    the year, so it is taken from ``received_at``. Columns whose header is not a date are skipped.
    Blocks are sliced from each grid's array of lines, which avoids a shuffle.
    """
    grid_cols = ["grid_id", "received_at"]
    headers = csv_fields(get("lines", 0))
    dates = transform(
        headers,
        lambda header, index: when(
            index > 0, parse_header_date(header, year("received_at"))
        ),
    )
    blocks_df = (
        grids.select(*grid_cols, csv_lines(col("csv_text")).alias("lines"))
        .withColumn("dates", dates)
        .select(
            *grid_cols,
            "dates",
            posexplode(_extract_complete_blocks(col("lines"))).alias(
                "block_at", "block"
            ),
        )
        .withColumn("block", transform("block", csv_fields))
    )
    exploded_df = blocks_df.select(
        *grid_cols,
        "block_at",
        "block",
        posexplode_outer("dates").alias("column_at", "game_date"),
    )
    block = col("block")
    return exploded_df.filter(col("game_date").isNotNull()).select(
        *grid_cols,
        (col("block_at") + 1).alias("block_no"),
        (col("column_at") + 1).alias("column_no"),
        "game_date",
        empty_to_null(block[0][0]).alias("team_code"),
        *(
            empty_to_null(strip_text(get(block[index], "column_at"))).alias(name)
            for index, name in enumerate(BLOCK_COLUMNS)
        ),
    )


def _extract_complete_blocks(lines: Column) -> Column:
    block_size = len(BLOCK_COLUMNS)
    last_start = array_size(lines) - block_size + 1
    start_positions = when(
        last_start >= 2, sequence(lit(2), last_start, lit(block_size))
    )
    return transform(start_positions, lambda start: F.slice(lines, start, block_size))
