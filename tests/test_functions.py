"""Tests for the column functions against hand-computed values."""

import csv
import itertools
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct

from goose_egg.functions import (
    arithmetic,
    csv_text,
    dates,
    innings,
    picks,
    starters,
    text,
)
from goose_egg.functions.innings import HIT, MISS, PENDING
from tests.support import apply_column_function, frame, game

NAN = float("nan")


def as_struct(parse):
    return lambda value: struct(
        *(column.alias(name) for name, column in parse(value).items())
    )


TEXT_CASES = {
    "inning_runs": (
        innings.inning_runs,
        {"0": 0, "0.0": 0, "2": 2, "1.9": 1, "0042": 42, "9999.5": 9999}
        | dict.fromkeys(
            ["12345", "1.", ".5", "-1", " 1", "1\n", "1e1", "٣", "", PENDING, None]
        ),
    ),
    "scored_flag": (
        innings.scored_flag,
        {"0": 0, "0.9": 0, "3.0": 1, PENDING: 0, "X": 0, None: 0},
    ),
    "strip_text": (
        text.strip_text,
        {
            " a  b\t\n": "a  b",
            "\xa0a\u3000": "a",
            "  ": "",
            "\u200ba": "\u200ba",
            None: None,
        },
    ),
    "digits_only": (
        text.digits_only,
        {"3Winner": 3, "1 0": 10, "007": 7, "": None, "X": None, "2147483648": None},
    ),
    "whole_number": (
        text.whole_number,
        {"4": 4, "4.9": 4, "-4": None, "4 ": None, "1234567890": None},
    ),
    "overall_record": (
        text.overall_record,
        {"12-9, 7-3 Home": "12-9", "10-11": "10-11", ", 1-0": None, None: None},
    ),
    "linescore_cell": (
        text.linescore_cell,
        {"3": "3", "010": "10"} | dict.fromkeys(["00", "X", "-", "", "1.0"], "0"),
    ),
    "iso_date": (
        dates.iso_date,
        {"2024-02-29": date(2024, 2, 29)}
        | dict.fromkeys(
            ["2023-02-29", "2024-2-1", "2024-02-01 ", "0000-01-01", "2024"]
        ),
    ),
    "parse_header_date": (
        lambda header: starters.parse_header_date(header, lit(2024)),
        {"Sat 4/26": date(2024, 4, 26), " mON\xa0 02/29 ": date(2024, 2, 29)}
        | dict.fromkeys(
            ["Mon 2/30", "Monday 6/2", "Mon6/2", "6/2", "Mon 6/2/24", "Notes", None]
        ),
    ),
    "parse_pitcher": (
        as_struct(starters.parse_pitcher),
        {
            "A. Reed (L)": ("A. Reed", "L"),
            "A. Reed ( )": ("A. Reed", None),
            "A. Reed (Jr) (L)": ("A. Reed (Jr) (L)", None),
            "OFF DAY": (None, None),
            None: (None, None),
        },
    ),
    "parse_pitcher_stats": (
        as_struct(starters.parse_pitcher_stats),
        {
            "2-1 3.10 ERA": ("2-1", 3.1),
            "ERA 2-1\xa04 more": ("2-1", 4.0),
            "2-1 -.-- ERA": ("2-1", None),
            "2-1 3.1x ERA": ("2-1", None),
            "3.10 ERA": (None, None),
            "2-1 3.10 era": (None, None),
        },
    ),
    "cell_by_header": (
        lambda name: text.cell_by_header(
            lit(["a", "b", "a", "c"]), lit(["1", "2", "3"]), name
        ),
        {"a": "1", "b": "2", "c": None, "d": None},
    ),
    "csv_lines": (
        csv_text.csv_lines,
        {"\ufeffa\r\n\r\n \nb\rc": ["a", " ", "b\rc"], "": [], None: None},
    ),
    "confidence_no": (
        picks.confidence_no,
        {"Strong": 1, "Medium": 2, "Caution": 3, "Weak": 4},
    ),
}

NUMBER_CASES = {
    "tier": (
        picks.tier,
        {
            70.0: 5,
            69.99: 4,
            65.0: 4,
            64.99: 3,
            55.0: 3,
            54.99: 2,
            50.0: 2,
            49.99: 1,
            45.0: 1,
        }
        | {44.99: 0, NAN: 0, None: 0},
    ),
    "tier_label": (
        lambda value: picks.tier_label(picks.tier(value)),
        {70.0: "🔥" * 5, 45.0: "🔥", 10.0: "no value"},
    ),
    "is_high_tier": (
        picks.is_high_tier,
        {55.0: True, 54.99: False, NAN: False, None: False},
    ),
    "pseudo_label": (picks.pseudo_label, {50.0: 1, 49.99: 0}),
    "matchup_probability": (
        lambda value: picks.matchup_probability(value, lit(62.5)),
        {82.76: 51.72, 0.0: 0.0},
    ),
    "rounded_percent": (
        lambda total: arithmetic.rounded_percent(lit(21), total),
        {32.0: 65.62, 0.0: None},
    ),
    "safe_percent": (
        lambda total: arithmetic.safe_percent(lit(1), total),
        {4.0: 25.0, 0.0: 0.0},
    ),
}


@pytest.mark.parametrize("name", [*TEXT_CASES, *NUMBER_CASES])
def test_column_function_returns_expected_values(spark, name):
    function, cases = (TEXT_CASES | NUMBER_CASES)[name]
    results = apply_column_function(
        spark, function, cases, "string" if name in TEXT_CASES else "double"
    )
    assert dict(zip(cases, results)) == cases


def test_round2_matches_numpy(spark):
    products = (
        np.outer(
            np.arange(5000, 9000, 37) / 100, np.arange(5000, 9000, 125) / 100
        ).ravel()
        / 100
    )
    assert (
        apply_column_function(spark, arithmetic.round2, products.tolist(), "double")
        == products.round(2).tolist()
    )


def test_csv_fields_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a," ', repeat=length)
    ]
    assert apply_column_function(spark, csv_text.csv_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_first_inning_flags_and_run_totals(spark):
    expected = {
        ("0", "0.0"): (False, True, True, 0, 0, 1),
        ("2.0", "1"): (False, True, False, 3, 1, 0),
        (None, "junk"): (False, False, True, 0, None, 0),
        ("1", None): (False, False, False, 1, None, 0),
        (None, PENDING): (True, False, False, 0, None, 0),
    }
    games = frame(
        spark,
        "boxscores",
        [game(1, "2025-04-01", "A", "B", *cells) for cells in expected],
    )
    functions = [
        innings.is_pending,
        innings.is_completed,
        innings.is_hit,
        innings.first_inning_runs,
    ]
    functions += [innings.yrfi_flag, innings.scoreless_flag]
    actual = games.select(
        "away_1", "home_1", *(function() for function in functions)
    ).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_confidence_label_depends_on_tier_and_pick(spark):
    cases = {
        (3, 1): "Strong",
        (2, 1): "Medium",
        (5, 0): "Caution",
        (2, 0): "Caution",
        (1, 1): "Weak",
        (0, 0): "Weak",
    }
    labels = apply_column_function(
        spark,
        lambda pair: picks.confidence_label(pair.a, pair.b),
        cases,
        "struct<a: int, b: int>",
    )
    assert labels == list(cases.values())


def test_model_correct_flags_only_true_positives(spark):
    cases = {(1, HIT): 1, (0, HIT): 0, (0, MISS): 0, (1, MISS): 0, (1, PENDING): 0}
    flags = apply_column_function(
        spark,
        lambda pair: picks.model_correct(pair.a, pair.b),
        cases,
        "struct<a: int, b: string>",
    )
    assert flags == list(cases.values())


def test_refresh_window_and_date_spine_boundaries(spark):
    days = [date(2025, 6, day) for day in range(1, 7)]
    today = lit(days[2])
    assert apply_column_function(
        spark, lambda day: dates.in_refresh_window(day, today), days, "date"
    ) == [False, *[True] * 4, False]
    assert apply_column_function(
        spark, lambda end: dates.date_spine(today, end), days[1:4], "date"
    ) == [None, days[2:3], days[2:4]]
