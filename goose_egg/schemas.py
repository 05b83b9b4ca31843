"""Column names and declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

SIDES = ("away", "home")
INNINGS = range(1, 10)
INNING_CELLS = [f"{side}_{inning}" for side in SIDES for inning in INNINGS]

# Natural key of a matchup. Not unique: both games of a doubleheader share it.
GAME_KEY = ["game_date", "away_team", "home_team"]
# Sort order for storing, listing and counting games.
HISTORY_ORDER = ["game_date", "home_team", "away_team"]
# Partition column of stored tables: the year and month of ``game_date``, e.g. 202504.
MONTH_PARTITION_COLUMN = "_month"
# The only game columns needed to compute rates and grade predictions.
FIRST_INNING_COLUMNS = ["game_id", *GAME_KEY, "away_1", "home_1"]
# Columns that a prediction adds to a matchup.
FORECAST_COLUMNS = ["away_batting_rate", "home_pitching_rate", "probability"]
# The same three columns, in model feature order.
FEATURE_COLUMNS = ["probability", "away_batting_rate", "home_pitching_rate"]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_GAME_HEADER_TYPES = {
    "away_team": TEXT,
    "away_record": TEXT,
    "away_score": INT,
    "home_team": TEXT,
    "home_record": TEXT,
    "home_score": INT,
}
# Inning columns are strings because they mix numbers ("2", "2.0") with "Pending".
_GAME_COLUMN_TYPES = {
    "game_id": LONG,
    "game_date": DATE,
    **_GAME_HEADER_TYPES,
    **dict.fromkeys(INNING_CELLS, TEXT),
}

GAME_HEADER_COLUMNS = list(_GAME_HEADER_TYPES)
GAME_COLUMNS = list(_GAME_COLUMN_TYPES)

BOXSCORES = _build_schema(**_GAME_COLUMN_TYPES)
BOXSCORE_UPDATES = _build_schema(
    fetch_id=LONG, fetched_at=TIMESTAMP, **_GAME_COLUMN_TYPES
)
SCOREBOARDS = _build_schema(
    fetch_id=LONG, fetched_at=TIMESTAMP, game_date=DATE, body=TEXT
)
BOXSCORE_PAGES = _build_schema(page_id=LONG, fetch_id=LONG, event_id=TEXT, html=TEXT)
HISTORY_FILES = _build_schema(file_id=LONG, file_name=TEXT, csv_text=TEXT)
STARTER_GRIDS = _build_schema(grid_id=LONG, received_at=TIMESTAMP, csv_text=TEXT)
TEAM_RATES = _build_schema(team=TEXT, batting_rate=DOUBLE, pitching_rate=DOUBLE)
TEAM_CODES = _build_schema(team_code=TEXT, team=TEXT)
MODEL_LEAVES = _build_schema(
    leaf_id=LONG,
    model_name=TEXT,
    tree_no=INT,
    probability_lo=DOUBLE,
    probability_hi=DOUBLE,
    batting_lo=DOUBLE,
    batting_hi=DOUBLE,
    pitching_lo=DOUBLE,
    pitching_hi=DOUBLE,
    vote=INT,
)
