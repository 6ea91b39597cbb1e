"""Monthly series, revisions, predictions and repaired codes on small made-up reports."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from wxframe.operators import distribution, features, registry, series
from wxframe.plans.statistics import file_statistics


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def reports(spark, rows):
    """rows: (id, observed, arrived, temp); delivered dates follow the observation."""
    full = [(i, o.year, o.month, o, a, t) for i, o, a, t in ((i, at(o), at(a), t) for i, o, a, t in rows)]
    return spark.createDataFrame(full, "id string, year int, month int, observed_at timestamp, ingested_at timestamp, temp double")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_missing_months_hold_the_normal(spark):
    r = reports(spark, [("a", f"{d}T12:00", f"{d}T13:00", t) for d, t in [("2000-11-03", 40.0), ("2001-02-01", 10.0), ("2001-11-05", 50.0), ("2002-01-09", 9999.9)]])
    got = rows_of(series.complete_series(r))
    assert len(got) == 13
    assert [g for g in got if not g[4]] == [("a", 2000, 11, 40.0, False), ("a", 2001, 11, 50.0, False), ("a", 2001, 2, 10.0, False)]
    assert got[1] == ("a", 2000, 12, None, True)
    r = reports(spark, [("a", f"{y}-0{m}-01T00:00", f"{y}-0{m}-01T01:00", float(y - 2000 + m)) for y, m in [(2000, 1), (2000, 2), (2001, 1), (2002, 2)]])
    assert ("a", 2001, 2, 3.0, True) in rows_of(series.complete_series(r))  # mean of 2 and 4


def test_a_month_comes_whole_from_the_busiest_station_of_a_site(spark):
    # b and c lie about 0.8 km apart, as do c and d; e has no usable place.
    stations = spark.createDataFrame([("b", 50.0, 8.0), ("c", 50.007, 8.0), ("d", 50.014, 8.0), ("e", None, None), ("f", 10.0, 10.0)], "station_id string, lat double, lon double")
    seen = [("b", "01-01", 1.0), ("c", "01-02", 5.0), ("c", "01-03", 7.0), ("d", "02-01", 3.0), ("b", "02-02", 4.0), ("e", "01-01", 8.0), ("x", "01-01", 9.0)]
    r = reports(spark, [(i, f"2000-{d}T00:00", f"2000-{d}T01:00", t) for i, d, t in seen])
    assert rows_of(series.site_series(r, stations)) == [
        ("b", 2000, 1, "c", 2, 6.0, 2),
        ("b", 2000, 2, "b", 1, 4.0, 2),
        ("e", 2000, 1, "e", 1, 8.0, 1),
    ]


def test_revisions_after_the_first_of_february(spark):
    r = reports(
        spark,
        [
            ("a", "2000-06-01T00:00", "2000-06-01T01:00", 10.0),
            ("a", "2000-06-01T00:00", "2000-07-01T01:00", 12.0),  # replaced before the cutoff: counts in neither
            ("a", "2000-06-01T00:00", "2001-02-01T00:00", 20.0),
            ("a", "2000-06-02T00:00", "2001-01-31T23:59", 14.0),
            ("b", "2000-06-02T00:00", "2001-03-01T00:00", 30.0),
        ],
    )
    assert rows_of(series.yearly_mean_revisions(r)) == [("a", 2000, 2, 2, 13.0, 17.0, 4.0), ("b", 2000, 0, 1, None, 30.0, None)]


def test_global_index_weighs_cells_by_area(spark):
    stations = spark.createDataFrame([("a", 0.0, 1.0), ("b", 4.0, 3.0), ("c", 60.0, 180.0), ("d", 61.0, -179.0)], "station_id string, lat double, lon double")
    temps = [("a", 0.0, 2.0), ("b", 0.0, 6.0), ("c", 0.0, 20.0), ("d", 0.0, 0.0)]
    r = reports(spark, [(i, f"{y}-01-01T00:00", f"{y}-01-01T01:00", t) for i, *two in temps for y, t in zip((2000, 2001), two, strict=True)])
    by_year = {x.year: x for x in series.global_index(r, stations).collect()}
    # Anomalies of 2001: cells (1 + 3) / 2 near the equator and (10 + 0) / 2 at 60 degrees.
    assert by_year[2001].anomaly == pytest.approx((2 * 0.9990482 + 5 * 0.4617486) / (0.9990482 + 0.4617486), abs=1e-6)
    assert (by_year[2001].n_stations, by_year[2001].n_months) == (4, 1)


def test_predictions_use_earlier_years_only(spark):
    seen = [(2000, 1.0, 10.0), (2000, 2.0, 12.0), (2001, 2.0, 12.0), (2001, 5.0, 0.0), (2002, 3.0, 1.0), (2002, 3.0, 3.0), (2002, 9999.9, 5.0)]
    df = spark.createDataFrame([("a", *s) for s in seen] + [("b", 2000, 4.0, 1.0), ("b", 2001, 4.0, 2.0), ("b", 2002, 4.0, 3.0)], "id string, year int, dewp double, temp double")
    got = {(r.inventoryId, r.year, r.dewp): (r.avg, r.n_train, r.predicted_avg) for r in features.predicted_means(df).collect()}
    assert got["a", 2000, 1.0] == (10.0, 0, None)
    assert got["a", 2001, 5.0] == (0.0, 2, pytest.approx(18.0))
    # Line through (1, 10), (2, 12), (2, 12), (5, 0): slope -3 through the means 2.5 and 8.5.
    assert got["a", 2002, 3.0] == (2.0, 4, pytest.approx(7.0))
    assert got["b", 2002, 4.0] == (3.0, 2, None)


def test_damaged_codes(spark):
    stations = spark.createDataFrame([("00123499999",), ("12345678901",), ("00000000000",)], "station_id string")
    ids = ["00123499999", "123499999", " 12345678901 ", "12345678901x", "", "  ", None]
    got = registry.repaired_codes(spark.createDataFrame([(i,) for i in ids], "id string"), stations)
    assert {r.id: (r.station_id, r.outcome) for r in got.collect()} == {
        ids[0]: (ids[0], "as_is"),
        ids[1]: (ids[0], "repaired"),
        ids[2]: ("12345678901", "repaired"),
        **{i: (None, "unmatched") for i in ids[3:]},
    }


def test_latency_and_suspects(spark):
    r = reports(spark, [("a", f"2000-01-{d:02}T00:00", f"2000-01-{d:02}T{d:02}:00", 20.0 + d % 3) for d in range(1, 12)] + [("a", "2001-01-01T00:00", "2001-01-01T01:00", 90.0)])
    assert rows_of(distribution.reporting_latency(r))[0] == ("a", 2000, 1, 11, 6.0, 10.5)
    assert [(x.temp, x.median_temp, x.mad) for x in distribution.suspect_temperatures(r).collect()] == [(90.0, 21.0, 1.0)]
    assert distribution.suspect_temperatures(r.limit(9)).count() == 0


def test_statistics_over_files_with_headers_of_their_own(spark, scratch):
    # Made-up files: the second has other columns in another order, and no month.
    for name, text in (("one.csv", "ID,Year,Month,MAX\n007,2000,1,1.5\n007,2000,2,\n"), ("two.csv", "MAX,Note,Month,Year,ID\n3.5,x,1,2000,007\n"), ("three.csv", "id,year,MAX\n007,2000,2\n")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    files = [f"{scratch}/one.csv", f"{scratch}/two.csv"]
    got = rows_of(file_statistics(spark, files, "MAX", f"{scratch}/avg", f"{scratch}/dev", results_fmt="json"))
    dev = pytest.approx(2**0.5)
    assert got == [("avg", 2000, 1, "007", 2.5), ("avg", 2000, 2, "007", None), ("avg", 2000, None, "007", 2.5), ("stdev", 2000, 1, "007", dev), ("stdev", 2000, 2, "007", None), ("stdev", 2000, None, "007", dev)]
    yearly = file_statistics(spark, f"{scratch}/three.csv", "MAX", f"{scratch}/avg", f"{scratch}/dev", grains=["year"], results_fmt="json")
    assert yearly.count() == len(got) + 2
    with pytest.raises(ValueError, match="MIN"):
        file_statistics(spark, files, "MIN", f"{scratch}/a", f"{scratch}/b")
