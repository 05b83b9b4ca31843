"""Building blocks of the DuckDB statements that the tests compare the queries with.

The statements favour plainness over scale: they use global windows and pairwise joins freely.
"""

GAME_KEY_SQL = "game_date, away_team, home_team"
HIT = "'✅ HIT'"
MISS = "'❌ MISS'"
IS_PENDING = (
    "(away_1 IS NOT DISTINCT FROM 'Pending' OR home_1 IS NOT DISTINCT FROM 'Pending')"
)


def runs(cell: str) -> str:
    """The runs in an inning cell, or NULL."""
    return rf"(CASE WHEN regexp_full_match({cell}, '[0-9]{{1,4}}(\.[0-9]+)?') THEN split_part({cell}, '.', 1)::INT END)"


def round_half_even(value: str) -> str:
    """Two decimals, halves to even."""
    return f"(round_even(({value}) * 100, 0) / 100)"


def nan_to_null(rate: str) -> str:
    """A rate, or NULL if it is NaN."""
    return f"(CASE WHEN NOT isnan({rate}) THEN {rate} END)"


def count_where(condition: str) -> str:
    """A BIGINT count of the rows that meet a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def decode_first_inning(games: str = "boxscores") -> str:
    """Games with their first inning decoded."""
    return f"""(
    SELECT *, {runs("away_1")} AS away_runs, {runs("home_1")} AS home_runs, {IS_PENDING} AS pending,
           away_runs + home_runs IS NOT NULL AS completed,
           coalesce(away_runs, 0) + coalesce(home_runs, 0) AS actual_runs,
           NOT pending AND actual_runs = 0 AS hit,
           CASE WHEN actual_runs = 0 THEN {HIT} ELSE {MISS} END AS result
    FROM {games})"""


def unpivot_sides(games: str = "boxscores") -> str:
    """Decoded games, once from each team's side."""
    return f"""(
    SELECT game_id, game_date, 'away' AS side, away_team AS team, home_team AS opponent, completed,
           coalesce(away_runs, 0) AS runs_for, coalesce(home_runs, 0) AS runs_against
    FROM {decode_first_inning(games)}
    UNION ALL
    SELECT game_id, game_date, 'home', home_team, away_team, completed, coalesce(home_runs, 0), coalesce(away_runs, 0)
    FROM {decode_first_inning(games)})"""


def with_forecast(rows: str, rates: str = "team_rates") -> str:
    """Rows with both rates and the probability."""
    return f"""(
    SELECT g.*, coalesce({nan_to_null("a.batting_rate")}, 50) AS away_batting_rate,
           coalesce({nan_to_null("h.pitching_rate")}, 50) AS home_pitching_rate,
           {round_half_even("away_batting_rate * home_pitching_rate / 100")} AS probability
    FROM {rows} g LEFT JOIN {rates} a ON a.team = g.away_team LEFT JOIN {rates} h ON h.team = g.home_team)"""


def csv_lines(text: str) -> str:
    """The list of a CSV file's non-empty lines."""
    return rf"list_filter(regexp_split_to_array(regexp_replace({text}, '^\x{{FEFF}}', ''), '\r?\n'), lambda l: l <> '')"


def split_csv_fields(line: str) -> str:
    """The list of a CSV line's unquoted fields."""
    quoted = """'^,"((?:[^"]|"")*)"?(.*)'"""
    return f"""list_transform(regexp_extract_all(',' || {line}, ',(?:"(?:[^"]|"")*"?)?[^,]*'), lambda f:
        CASE WHEN f[2] = '"' THEN replace(regexp_extract(f, {quoted}, 1), '""', '"') || regexp_extract(f, {quoted}, 2)
             ELSE f[2:] END)"""


BATTING_RATE = round_half_even(f"{count_where('runs_for = 0')} / count(*) * 100")
PITCHING_RATE = round_half_even(f"{count_where('runs_against = 0')} / count(*) * 100")

LATEST_UPDATES = f"(FROM boxscore_updates QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY {GAME_KEY_SQL}))"

MERGED_GAMES = f"""(
    SELECT * EXCLUDE (fetched_at) FROM {LATEST_UPDATES}
    UNION ALL BY NAME
    SELECT * FROM boxscores ANTI JOIN boxscore_updates USING ({GAME_KEY_SQL}))"""


def aggregate_team_rates(games: str) -> str:
    """Each team's games and rates, pending games included."""
    return f"""(
    SELECT team, count(*) AS games, {BATTING_RATE} AS batting_rate, {PITCHING_RATE} AS pitching_rate
    FROM {unpivot_sides(games)} GROUP BY team)"""


def with_frozen_model_picks(rows: str, model_name: str) -> str:
    """Rows with a frozen model's prediction and pick."""
    return f"""(
    WITH games AS (FROM {rows}), votes AS (
        SELECT probability, away_batting_rate, home_pitching_rate, sum(vote) AS votes
        FROM (SELECT DISTINCT probability, away_batting_rate, home_pitching_rate FROM games) JOIN model_leaves
          ON model_name = '{model_name}'
         AND coalesce(probability_lo < probability, true) AND coalesce(probability <= probability_hi, true)
         AND coalesce(batting_lo < away_batting_rate, true) AND coalesce(away_batting_rate <= batting_hi, true)
         AND coalesce(pitching_lo < home_pitching_rate, true) AND coalesce(home_pitching_rate <= pitching_hi, true)
        GROUP BY ALL)
    SELECT games.*, (coalesce(votes, 0) > 0)::INT AS prediction,
           CASE WHEN prediction = 1 THEN {HIT} ELSE {MISS} END AS model_pick
    FROM games LEFT JOIN votes USING (probability, away_batting_rate, home_pitching_rate))"""


TIER = """CASE WHEN probability >= 70 THEN 5 WHEN probability >= 65 THEN 4 WHEN probability >= 55 THEN 3
               WHEN probability >= 50 THEN 2 WHEN probability >= 45 THEN 1 ELSE 0 END"""
CONFIDENCE = """CASE WHEN tier < 2 THEN 'Weak' WHEN prediction = 0 THEN 'Caution'
                     WHEN tier = 2 THEN 'Medium' ELSE 'Strong' END"""
