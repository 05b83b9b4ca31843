"""Small input tables that cover edge cases.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
import random
from datetime import date, datetime, timedelta

from goose_egg.schemas import INNING_CELLS
from tests.support import fetched, game

SKEWED_TEAM = "Hosts"
# The last two names sort differently by code point than by UTF-16 code unit.
TEAMS = [
    "Owls",
    "OWLS",
    "Owls ",
    "Bears, Reserve",
    'The "Foxes"',
    "Ñandúes",
    "Ñandúes",
    SKEWED_TEAM,
    "Ａces",
    "🦅 Hawks",
]
NUMERIC_CELLS = ["0"] * 14 + ["0.0", "0.9", "00", "1", "1", "2.0", "9999"]
CELLS = [*NUMERIC_CELLS, "Pending", None, "", "X", "pending", "12345", "1.", " 1"]
DAYS = [
    date(2023, 12, 31),
    *(date(2024, 2, 27) + timedelta(n) for n in range(4)),
    *(date(2025, 5, 29) + timedelta(n) for n in range(7)),
]


def make_page(
    away="Owls",
    home="Bears",
    scores=("2", "3"),
    away_cells="020000000",
    home_cells="12000000X",
    table=None,
):
    """Build the HTML for a well-formed game page. ``table`` overrides the line score markup."""
    if table is None:
        header = "".join(f"<th>{name}</th>" for name in ["", *range(1, 10), "R"])
        rows = [
            "<td>T</td>" + "".join(f"<td>{cell}</td>" for cell in cells)
            for cells in (away_cells, home_cells)
        ]
        table = make_linescore(
            f"<thead><tr>{header}</tr></thead><tbody><tr>{rows[0]}</tr><tr>{rows[1]}</tr></tbody>"
        )
    teams_html = "".join(
        f'<h2 class="ScoreCell__TeamName wide">{team}</h2>' for team in (away, home)
    )
    records_html = '<div class="Gamestrip__Record">12-9, 5-6 Away</div><div class="x Gamestrip__Record">10-11</div>'
    scores_html = "".join(
        f'<div class="Gamestrip__Score">{score}</div>' for score in scores
    )
    return f"<!DOCTYPE html><html><body>{teams_html}{records_html}{scores_html}<br>{table}</body></html>"


def make_linescore(content):
    return f'<table class="Table Table--align-center">{content}</table>'


PAGES = [
    make_page(),
    make_page(home="Hosts", away_cells="000", home_cells="000"),
    make_page(
        away="&nbsp; Tom &amp; <b>Jerry</b>&#x27;s ",
        home="&Ntilde;and&#250;es",
        scores=("0", "1<i>Winner</i>0"),
    ),
    make_page(scores=(), table=""),
    make_page(scores=("4",)),
    make_page(scores=("", "99999999999")),
    make_page(scores=("000000000007", "٣")),
    make_page(away=" &nbsp;"),
    make_page(
        away_cells=[
            "007",
            " 1 ",
            "1.0",
            "",
            "-",
            "<b>1</b>2",
            "99999999999999999999",
            "٣",
            "00",
        ]
    ),
    make_page(home_cells="12"),
    make_page(
        table=make_linescore("<tbody><tr><td>1</td></tr><tr><td>2</td></tr></tbody>")
    ),
    make_page(
        table=make_linescore(
            "<thead><th>1</th></thead><tbody><tr><td>1</td></tr><tr><td>2</td></tr></tbody>"
        )
    ),
    make_page(
        table=make_linescore(
            "<thead><tr><th>1</th></tr></thead><tr><td>1</td></tr><tr><td>2</td></tr>"
        )
    ),
    make_page(
        table=make_linescore(
            "<thead><tr><th>1</th></tr></thead><tbody><tr><td>1</td></tr></tbody>"
        )
    ),
    make_page(
        table=make_linescore(
            "<thead><tr><th> 2</th><th>1</th><th>1</th></tr></thead><tbody><tr><td>5<td>6<td>7</tr>"
            * 2
        )
    ),
    make_page().replace(
        "Table Table--align-center", "Table Table--align-center Table--wide"
    ),
    make_page().replace(
        '<table class="Table Table--align-center">',
        "<TABLE id='a>b' CLASS = 'Table Table--align-center'>",
    ),
    make_page().replace("ScoreCell__TeamName wide", "ScoreCell__TeamNames"),
    make_page().replace(
        'class="Gamestrip__Score"',
        'data-class="Gamestrip__Score" class=gamestrip__score',
    ),
    make_page().replace('"ScoreCell__TeamName wide"', "ScoreCell__TeamName"),
    f"<!-- {make_page('A', 'B')} --><script>var x = '{make_page('C', 'D')}';</script>{make_page('E', 'F')}",
    '<a title="<!--"></a><div><h2 class="ScoreCell__TeamName">1 < 2</div> no</p>'
    + make_page(),
    make_page(scores=("<div>1</div>2", "3"))[:-60],
    make_page().split("<tbody>")[0],
    make_page().split("Bears")[0] + "Bea",
    "<html><body>503 Service Unavailable</body></html>",
    "",
    None,
]

MALFORMED_SCOREBOARDS = [
    None,
    "",
    "null",
    "7",
    '""',
    "<html>502</html>",
    '[{"events": [{"id": "1"}]}]',
    '{"events": [{"id": "1"}',
    '{"events": [{"id": "1"}], "note": "cut',
    '{"events": [{"id": "1"}]} trailing',
    '{"events": [{"id": "1"}]},{}',
    '{"events": [{"id": "1"}]}}',
    '{"events": [{"id": "1"},]}',
    '{"events": [{"id": 01}]}',
    "{'events': [{'id': '1'}]}",
]
EDGE_CASE_SCOREBOARDS = [
    "{}",
    ' \n{"events" : [ ] }\t',
    '{"Events": [{"id": "1"}], "leagues": [{"events": [{"id": "2"}]}]}',
    '{"events": null}',
    '{"events": {"id": "1"}}',
    '{"events": "[1, 2]"}',
    '{"events": [7, null, "8", [{"id": "9"}], "{\\"id\\": \\"1\\"}", {"ID": "1"}, {"game": {"id": "1"}}, {"id": 3}]}',
    '{"events": [{"id": 1.0}, {"id": -1}, {"id": 1e2}, {"id": true}, {"id": null}, {"id": [1]}, {"id": {"id": 1}}]}',
    '{"events": [{"id": "1234567890123456789"}, {"id": 123456789012345678}, {"id": "1\\n"}, {"id": " 1"}, {"id": ""}]}',
    '{"note": "a \\"b\\" \\\\", "note": 1, "events": [{"id": "001"}, {"id": "\\u0032"}, {"id": "1"}, {"id": 1}]}',
]

_HEADER = "Game Date,Away Team,Away Score,Home Team,Away 1th,Home 1th"
HISTORY_FILES = [
    None,
    "",
    "\ufeff\r\n\n",
    _HEADER,
    f'\ufeff{_HEADER}\r\n2022-04-01,"Bears, ""B""",4.0, Owls ,2.0,Pending\r\n\r\n2022-04-01,A,-3,B,n/a,""\r\n',
    f"\n{_HEADER}\n2022-02-30,A,1,B,0,0\n2022-4-1,A,1,B,0,0\n2022-04-01 ,A,1,B,0,0\n2022-04-01,,1,B,0,0\n \n",
    f'{_HEADER}\n2022-04-01,A,1,B,0\n2022-04-01,A,1,B,0,0,0\n2022-04-01,"A,1,B,0,0\n2022-04-01,A,1234567890,B,0,"1',
    'index,"Home Team",Away Team,Away Team,Game Date,,Notes\n0,B,A,7,2024-02-29,,x\n0,B,A,7,2024-02-29,,x\n',
    "game date,Away Team,Home Team,Away 1th,Home 1th\n2022-04-01,A,B,-1,-1.5\n",
]


def make_edge_case_tables():
    rng = random.Random(7)
    games = _make_games(rng)
    scoreboards, pages = _make_raw_payloads(rng)
    return {
        "boxscores": games,
        "boxscore_updates": _make_updates(rng, games),
        "scoreboards": scoreboards,
        "boxscore_pages": pages,
        "history_files": [
            {"file_id": n - 2, "file_name": "../same name.csv", "csv_text": text}
            for n, text in enumerate(HISTORY_FILES)
        ],
        "starter_grids": _make_grids(rng),
        "team_rates": _make_team_rates(),
        "team_codes": [
            {"team_code": code, "team": team}
            for code, team in [
                ("OWL", "Owls"),
                ("OLD", "Owls"),
                ("HOS", SKEWED_TEAM),
                (" BRS", TEAMS[3]),
                ("ZZZ", "Gone"),
            ]
        ],
        "model_leaves": _make_model_leaves(rng),
    }


def _make_random_game(rng, game_id, day, away, home):
    later_inning_values = CELLS if game_id % 5 == 0 else ["0", "1"]
    cells = {
        cell: rng.choice(CELLS if cell.endswith("1") else later_inning_values)
        for cell in INNING_CELLS
    }
    if day == DAYS[-1] or rng.random() < 0.1:
        cells = dict.fromkeys(INNING_CELLS, "Pending")
    scores = {"away_score": rng.choice([None, 3, 30]), "home_score": 20_000}
    return game(
        game_id,
        day,
        away,
        home,
        away_record=rng.choice([None, "", "12-9", "\\"]),
        **scores,
        **cells,
    )


def _make_games(rng):
    games = []
    for index in range(260):
        home = SKEWED_TEAM if index % 3 == 0 else rng.choice(TEAMS)
        non_unique_id = index // 2 * 2 if index % 11 == 0 else index
        row = _make_random_game(
            rng, non_unique_id, rng.choice(DAYS), rng.choice(TEAMS), home
        )
        games += [row] * rng.choice([1] * 9 + [3])
    return games + [game(999, DAYS[8], "Owls", SKEWED_TEAM)] * 100


def _make_updates(rng, games):
    updates = []
    new_games = [
        game(2000 + n, date(2025, 7, 1), TEAMS[n], "Newcomers") for n in range(4)
    ]
    for base_game in rng.sample(games[:280], 40) + new_games:
        for fetch_id in rng.sample(range(-2, 9), rng.randint(1, 5)):
            for _ in range(rng.choice([1, 1, 1, 2])):
                row = _make_random_game(
                    rng,
                    base_game["game_id"],
                    base_game["game_date"],
                    base_game["away_team"],
                    base_game["home_team"],
                )
                fetched_at = datetime(2025, 6, 1) + timedelta(
                    microseconds=rng.randrange(5 * 86_400 * 10**6)
                )
                updates += [fetched(fetch_id, row, fetched_at)] * rng.choice(
                    [1] * 9 + [2]
                )
    rng.shuffle(updates)
    return updates


def _make_raw_payloads(rng):
    valid_bodies = [
        json.dumps({"events": [{"id": str(n)} for n in [*range(len(PAGES) + 1), 1]]})
    ] * 4
    bodies = valid_bodies + MALFORMED_SCOREBOARDS + EDGE_CASE_SCOREBOARDS
    days = [DAYS[8], DAYS[8], DAYS[1], DAYS[5]] + [
        rng.choice(DAYS[4:]) for _ in bodies[4:]
    ]
    scoreboards = [
        {
            "fetch_id": n,
            "fetched_at": datetime(2025, 5, 31, 23, 59),
            "game_date": day,
            "body": body,
        }
        for n, (day, body) in enumerate(zip(days, bodies))
    ]
    downloads = [(0, str(n), html) for n, html in enumerate(PAGES)]
    downloads += [
        (rng.randint(1, 3), str(rng.randrange(12)), rng.choice(PAGES))
        for _ in range(50)
    ]
    downloads += [
        (fetch_id, event_id, make_page())
        for fetch_id in (4, len(bodies) - 1, 777)
        for event_id in ("1", "001")
    ]
    pages = [
        {"page_id": n, "fetch_id": fetch_id, "event_id": event_id, "html": html}
        for n, (fetch_id, event_id, html) in enumerate(downloads)
    ]
    rng.shuffle(pages)
    return scoreboards, pages


def _make_grids(rng):
    headers = [
        '"Mon 6/2"',
        "sun\xa0 06/01 ",
        "Tue 6/3",
        "Tue 6/3",
        "Thu 2/29",
        "Sat 5/31",
    ]
    headers += ["Notes", "Mon 13/1", "Monday 6/2"]
    named_pitchers = [
        '"A. Reed (L)"',
        "\xa0B. Stone(R) ",
        "C. Vale ()",
        "D. Frost (Jr) (L)",
        '"Marsh, F. ( R"',
    ]
    pitchers = named_pitchers * 2 + ["(R)", "OFF DAY", "---", ""]
    stats = ["2-1 3.10 ERA"] * 4
    stats += [
        "ERA 0-0\xa0 4 x",
        "3.10 ERA",
        "2-1 3.10",
        "2-1 -.-- ERA",
        "1-ERA1 2.5ERA",
        "2-1 3. ERA",
        "",
    ]
    grids = [{"grid_id": -1, "received_at": datetime(2025, 6, 1), "csv_text": None}]
    for grid_id in range(14):
        day_headers = rng.sample(headers, 6)
        lines = [",".join([rng.choice(["", "Fri 5/30"]), *day_headers])]
        for code in rng.choices(
            ["OWL", "OLD", "HOS", " BRS", "", "NEW"], k=grid_id % 7
        ):
            block = {code: pitchers, "game": ["1:10pm", ""], "stats": stats}
            block |= {"oppBat": [" .250 ", " "], "oppPitch": ["X R"]}
            for label, cells in block.items():
                lines.append(
                    ",".join(
                        [label, *rng.choices(cells, k=rng.choice([6, 6, 6, 3, 8]))]
                    )
                )
            lines.append("")
        lines += ["CUT,E. North (R)", "game"][: grid_id % 3]
        received_at = rng.choice(
            [
                datetime(2024, 2, 28),
                datetime(2025, 5, 30, 1, 2, 3, 456789),
                datetime(2025, 6, 4),
            ]
        )
        csv_text = rng.choice(["\n", "\r\n"]).join(lines)
        grids.append(
            {"grid_id": grid_id, "received_at": received_at, "csv_text": csv_text}
        )
    return grids


def _make_team_rates():
    rates = [(70.0, 100.0), (82.76, 62.5), (None, 90.0), (65.0, float("nan"))]
    rates += [(100.0, 55.0), (0.0, 45.0), (90.0, 80.0), (50.0, 100.0)]
    rates_by_team = dict(zip(TEAMS, rates)) | {"Gone": (60.0, None)}
    return [
        {"team": team, "batting_rate": pair[0], "pitching_rate": pair[1]}
        for team, pair in rates_by_team.items()
    ]


def _make_model_leaves(rng):
    bounds = [None] * 7 + [-5.0, 45.0, 50.0, 62.5, 70.0, 100.0, 120.0]
    bound_columns = [
        f"{feature}_{suffix}"
        for feature in ("probability", "batting", "pitching")
        for suffix in ("lo", "hi")
    ]
    return [
        {
            "leaf_id": n,
            "model_name": rng.choice(["forest", "boosted", "other"]),
            "tree_no": n % 4 + 1,
            "vote": rng.choice([-2, -1, 1, 2, 2**31 - 1, 1 - 2**31]),
            **{column: rng.choice(bounds) for column in bound_columns},
        }
        for n in range(150)
    ]
