"""Pure-Python reference implementation of ingestion, using standard library parsers to verify the Spark jobs."""

import json
import re
from html.parser import HTMLParser

from goose_egg.schemas import (
    GAME_COLUMNS,
    GAME_HEADER_COLUMNS,
    GAME_KEY,
    INNING_CELLS,
    INNINGS,
    SIDES,
)


class Node:
    def __init__(self, tag, class_text, parent):
        self.tag = tag
        self.class_text = class_text
        self.parent = parent
        self.children = []

    def find(self, tag):
        nodes = [child for child in self.children if isinstance(child, Node)]
        return [
            match
            for node in nodes
            for match in ([node] if node.tag == tag else []) + node.find(tag)
        ]

    def text(self):
        return "".join(
            child.text() if isinstance(child, Node) else child
            for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.node = Node("", "", None)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        child = Node(tag, dict(attrs).get("class") or "", self.node)
        self.node.children.append(child)
        if tag not in ("br", "img", "meta"):
            self.node = child

    def handle_endtag(self, tag):
        node = self.node
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.node = node.parent

    def handle_data(self, data):
        if self.node.tag not in ("script", "style"):
            self.node.children.append(data)


def parse_page(html):
    root = TreeBuilder(html or "").root
    return {**_parse_header(root), **_parse_innings(root)}


def _parse_header(root):
    def extract_texts(tag, class_name):
        return [
            node.text().strip()
            for node in root.find(tag)
            if class_name in node.class_text.split()
        ][:2]

    teams = extract_texts("h2", "ScoreCell__TeamName")
    scores = extract_texts("div", "Gamestrip__Score")
    header = dict.fromkeys(GAME_HEADER_COLUMNS)
    if len(teams) < 2 or not all(teams):
        return {"status": "no_teams", **header}
    if len(scores) == 1:
        return {"status": "one_score", **header}
    for side, team in zip(SIDES, teams):
        header[f"{side}_team"] = team
    for side, record in zip(SIDES, extract_texts("div", "Gamestrip__Record")):
        header[f"{side}_record"] = record.partition(",")[0] or None
    for side, score in zip(SIDES, scores):
        digits = "".join(re.findall("[0-9]", score))
        header[f"{side}_score"] = (
            int(digits) if digits and int(digits) < 2**31 else None
        )
    return {"status": "ok", **header}


def _parse_innings(root):
    cells = dict.fromkeys(INNING_CELLS, "Pending")
    tables = [
        table
        for table in root.find("table")
        if table.class_text == "Table Table--align-center"
    ]
    if not tables:
        return cells
    headers = tables[0].find("thead")
    bodies = tables[0].find("tbody")
    if not (headers and headers[0].find("tr") and bodies):
        return dict.fromkeys(INNING_CELLS)
    rows = [
        headers[0].find("tr")[0].find("th"),
        *(row.find("td") for row in bodies[0].find("tr")[:2]),
    ]
    columns = (
        [[node.text().strip() for node in column] for column in zip(*rows)]
        if len(rows) == 3
        else []
    )
    for label, *values in reversed(columns):
        if label in map(str, INNINGS):
            for side, value in zip(SIDES, values):
                cells[f"{side}_{label}"] = (
                    str(int(value)) if re.fullmatch("[0-9]+", value) else "0"
                )
    return cells


def parse_event_ids(body):
    """Return each event's ID as a string (None if invalid), or None if the payload is not a JSON object."""
    try:
        payload = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(payload, dict):
        return None
    events = payload.get("events")
    raw_ids = (
        [event.get("id") if isinstance(event, dict) else None for event in events]
        if isinstance(events, list)
        else []
    )
    return [
        str(raw_id) if re.fullmatch("[0-9]{1,18}", str(raw_id)) else None
        for raw_id in raw_ids
    ]


def ingest(scoreboards, pages):
    """Parse the latest page for each scoreboard event and return the accepted games and rejected records."""
    latest_pages = {
        (page["fetch_id"], page["event_id"]): page
        for page in sorted(pages, key=lambda page: page["page_id"])
    }
    games, rejects = [], []
    for scoreboard in scoreboards:
        base_row = {
            "fetch_id": scoreboard["fetch_id"],
            "game_date": scoreboard["game_date"],
            "game_id": None,
            "page_id": None,
        }
        event_ids = parse_event_ids(scoreboard["body"])
        if event_ids is None:
            rejects.append({**base_row, "event_no": 0, "reason": "bad_scoreboard"})
        for event_no, event_id in enumerate(event_ids or [], start=1):
            event_row = {
                **base_row,
                "event_no": event_no,
                "game_id": event_id and int(event_id),
            }
            page = latest_pages.get((scoreboard["fetch_id"], event_id))
            if page is None:
                rejects.append(
                    {**event_row, "reason": "no_page" if event_id else "bad_id"}
                )
                continue
            parsed = parse_page(page["html"])
            status = parsed.pop("status")
            if status == "ok":
                games.append({**event_row, "page_id": page["page_id"], **parsed})
            else:
                rejects.append(
                    {**event_row, "page_id": page["page_id"], "reason": status}
                )
    return games, rejects


def ingest_daily_games(scoreboards, pages):
    """Return the accepted games from fetches within the refresh window."""
    daily_scoreboards = [
        row
        for row in scoreboards
        if -1 <= (row["game_date"] - row["fetched_at"].date()).days <= 2
    ]
    return ingest(daily_scoreboards, pages)[0]


def runs(cell):
    match = re.fullmatch(r"([0-9]{1,4})(\.[0-9]+)?", cell or "")
    return int(match[1]) if match else None


def upsert_history(history, updates):
    """Return the history with the rows from the latest fetch of each game key upserted."""

    def get_game_key(row):
        return tuple(row[name] for name in GAME_KEY)

    latest_fetch_ids = {
        get_game_key(row): row["fetch_id"]
        for row in sorted(updates, key=lambda row: row["fetch_id"])
    }
    merged = []
    for row in [*history, *updates]:
        if row.get("fetch_id") == latest_fetch_ids.get(get_game_key(row)):
            output_row = {
                name: row.get(name) for name in ["fetch_id", *GAME_COLUMNS, "yrfi"]
            }
            away_runs = runs(row["away_1"])
            home_runs = runs(row["home_1"])
            if None not in (away_runs, home_runs):
                output_row.update(
                    away_1=str(away_runs),
                    home_1=str(home_runs),
                    yrfi=int(away_runs + home_runs > 0),
                )
            merged.append(output_row)
    return merged


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]
