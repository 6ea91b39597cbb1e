"""Request validation, resubmissions and answers on hand-made requests.

The requests and stations below are made up for the test."""

from __future__ import annotations

import datetime as dt

from wxframe.operators import requests

STATIONS = [("01234599999",), ("11111111111",)]
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _req(spark, rows):
    schema = (
        "request_id bigint, submitted_at timestamp, station_id string, column_name string, "
        "statistic string, grain string, aux_column string, years array<int>"
    )
    return spark.createDataFrame(rows, schema)


def test_validation_rules_in_order(spark):
    rows = [
        (1, T0, " 01234599999 ", " TEMP", "avg", "year", None, [2000]),
        (2, T0, None, "temp", "avg", "year", None, [2000]),
        (3, T0, "  ", "temp", "avg", "year", None, [2000]),
        (4, T0, "012345999999", "temp", "avg", "year", None, [2000]),
        (5, T0, "01234599999", "humidity", "avg", "year", None, [2000]),
        (6, T0, "01234599999", "temp", "Avg", "year", None, [2000]),
        (7, T0, "01234599999", "temp", "avg", "day", None, [2000]),
        (8, T0, "01234599999", "temp", "least_squares", "year", None, [2000]),
        (9, T0, "01234599999", "temp", "least_squares", "year", "TEMP", [2000]),
        (10, T0, "01234599999", "temp", "least_squares", "year", "dewp", [2000]),
        (11, T0, "01234599999", "temp", "avg", "year", None, None),
        (12, T0, "01234599999", "temp", "avg", "year", None, [None]),
        (13, T0, "01234599999", "temp", "avg", "year", None, [1990, None, 2030]),
        (14, T0, "01234599999", "temp", "avg", "month", None, [1990, 2024]),
        (15, T0, "01234599999", "", "avg", "year", None, [2000]),
    ]
    stations = spark.createDataFrame(STATIONS, "station_id string")
    got = {r.request_id: r.status for r in requests.validate(_req(spark, rows), stations).collect()}
    assert got == {
        1: "ok",
        2: "no_station",
        3: "no_station",
        4: "unknown_station",
        5: "bad_column",
        6: "bad_statistic",
        7: "bad_grain",
        8: "bad_aux",
        9: "bad_aux",
        10: "ok",
        11: "no_years",
        12: "no_years",
        13: "years_out_of_range",
        14: "ok",
        15: "bad_column",
    }


def test_resubmission_chain_points_to_first_original(spark):
    s = dt.timedelta(seconds=1)
    base = ("01234599999", "temp", "avg", "year", None, [2000, 2001])
    rows = [
        (10, T0, *base),
        (11, T0 + 100 * s, *base),
        (12, T0 + 350 * s, *base),
        (13, T0 + 2000 * s, *base),
        (14, T0 + 2300 * s, *base),
        (20, T0 + 10 * s, "01234599999", "temp", "avg", "year", None, [2001, 2000]),
        (30, T0 + 20 * s, None, "temp", "avg", "year", None, None),
        (31, T0 + 30 * s, None, "temp", "avg", "year", None, None),
        (40, T0, "11111111111", "temp", "avg", "year", None, [2000]),
        (39, T0, "11111111111", "temp", "avg", "year", None, [2000]),
    ]
    got = {r.request_id: r.original_id for r in requests.resubmissions(_req(spark, rows)).collect()}
    assert got == {11: 10, 12: 10, 14: 13, 31: 30, 40: 39}


def test_answers_pick_measure_grain_and_years(spark):
    readings = spark.createDataFrame(
        [
            ("01234599999", 2000, 1, 10.0, "0.10"),
            ("01234599999", 2000, 1, 20.0, "0.30G"),
            ("01234599999", 2000, 2, 9999.9, "T"),
            ("01234599999", 2001, 1, 5.0, None),
            ("11111111111", 2000, 1, 7.0, "0.50"),
        ],
        "id string, year int, month int, temp double, prcp string",
    )
    for m in ("dewp", "slp", "visib", "wdsp", "gust", "sndp"):
        readings = readings.withColumn(m, readings.temp * 0 + 1.0)
    stations = spark.createDataFrame(STATIONS, "station_id string")
    rows = [
        (1, T0, "01234599999", "temp", "avg", "year", None, [2000, 2000, 2002, None]),
        (2, T0, "01234599999", "temp", "stdev", "month", None, [2000]),
        (3, T0, "01234599999", "prcp", "avg", "year", None, [2000]),
    ]
    valid = requests.validate(_req(spark, rows), stations)
    got = {(r.request_id, r.year, r.month): r.value for r in requests.answer(valid, readings).collect()}
    assert got[(1, 2000, None)] == (10.0 + 20.0 + 9999.9) / 3
    assert (1, 2002, None) not in got
    assert abs(got[(2, 2000, 1)] - 7.0710678) < 1e-6
    assert got[(2, 2000, 2)] is None
    assert abs(got[(3, 2000, None)] - 0.10) < 1e-12
    assert len(got) == 4
