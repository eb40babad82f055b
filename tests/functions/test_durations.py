"""Tests for parsing Spanish play time durations."""

from pyspark.sql import functions as F

from skillboard.functions.durations import (
    careful_play_time_parts,
    play_time_parts,
    total_minutes,
)
from skillboard.functions.numbers import LONG_MAX
from tests.support.spark import evaluate

STANDARD_DURATIONS = {
    "1 día, 6 horas y 40 minutos": [1, 6, 40],
    "12 días, 13 horas y 5 minutos": [12, 13, 5],
    "1 día y 3 horas": [1, 3, 0],
    "1 día y 30 minutos": [1, 0, 30],
    "1 hora y 9 minutos": [0, 1, 9],
    "13 horas": [0, 13, 0],
    "5 minutos": [0, 0, 5],
    "30 segundos": [0, 0, 0],
    "": [0, 0, 0],
    None: [0, 0, 0],
}


def read(spark, parser, texts):
    return evaluate(spark, lambda text: F.array(*parser(text).values()), texts)


def test_both_parsers_agree_on_standard_durations(spark):
    assert read(spark, play_time_parts, STANDARD_DURATIONS) == STANDARD_DURATIONS
    assert (
        read(spark, careful_play_time_parts, STANDARD_DURATIONS) == STANDARD_DURATIONS
    )


def test_play_time_parts_preserves_known_parsing_errors(spark):
    expected = {
        "100 días, 2 horas y 1 minuto": [10, 2, 1],
        "3 días, 15 minutos": [3, 0, 3],
        "2 DÍAS y 3 HORAS": [0, 0, 0],
        "2 dias y 3 horas": [0, 2, 0],
        "4\xa0horas y\xa059\xa0minutos": [0, 4, 0],
        "12 minutos y": [0, 0, 0],
        "1 día,\n7 horas": [1, 7, 0],
    }
    assert read(spark, play_time_parts, expected) == expected


def test_total_minutes_sums_all_components(spark):
    expected = {
        "100 días, 2 horas y 1 minuto": 144_121,
        "2 semanas y 1 DÍA": 21_600,
        "2 di\N{COMBINING ACUTE ACCENT}as": 2_880,
        "4\xa0horas y 59minutos": 299,
        "1 hora 1 hora 30 segundos": 120,
        "1.500 minutos": 500,
        "2 days, 3 hours": 0,
        f"{2**62} horas": LONG_MAX,
        f"{2**70} minutos": LONG_MAX,
        None: None,
    }
    assert evaluate(spark, total_minutes, expected) == expected
