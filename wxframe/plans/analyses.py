"""Read-only analyses of the tables: climate summaries, daily figures, data
quality, text statistics, requests and station geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxframe.operators import asof, bulletins, climate, climate_groups as groups, daily, distribution, gaps, inventory, neighbours, quality, registry, regression, requests, seasons, series, spatial, words
from wxframe.session import new_location
from wxframe.sinks.keyed import add_batch, read_newest
from wxframe.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Climate summaries over the current reports.


def country_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid temperature per country and year."""
    return climate.country_yearly_mean(_t(spark, data_dir, "readings"), _t(spark, data_dir, "stations"), _t(spark, data_dir, "countries"))


def station_rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked within country and year by yearly mean, warmest first."""
    return climate.rank_in_country(_t(spark, data_dir, "readings"), _t(spark, data_dir, "stations"), _t(spark, data_dir, "countries"))


def top_hottest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten warmest stations of each year, ties at the cut included."""
    return climate.hottest_stations(_t(spark, data_dir, "readings"), 10)


def grid_cell_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid temperature per one-degree cell and year."""
    return climate.grid_cell_yearly_mean(_t(spark, data_dir, "readings"), _t(spark, data_dir, "stations"))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal temperature per station and calendar month."""
    return climate.climatology(_t(spark, data_dir, "readings"))


def monthly_temp_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean temperature against the station's normal."""
    return climate.anomalies(_t(spark, data_dir, "readings"))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean against the previous calendar year's."""
    return climate.year_over_year(_t(spark, data_dir, "readings"))


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of yearly mean temperature over the years."""
    return climate.warming_trend(_t(spark, data_dir, "readings"))


# Daily figures.


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and local day of the current reports, written to a
    daily summary table and read back."""
    out = daily.daily_summary(_t(spark, data_dir, "readings"))
    target = new_location(spark, "daily_summary")
    out.write.parquet(target)
    return spark.read.parquet(target)


def station_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of days of each month with at least one report."""
    return daily.month_coverage(_t(spark, data_dir, "readings"))


def frost_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per station and year whose minimum valid temperature fell below 32 °F."""
    return daily.frost_days(_t(spark, data_dir, "readings"))


def hottest_day_per_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest valid temperature per station and year and the day it was reached."""
    return daily.hottest_day(_t(spark, data_dir, "readings"))


def degree_days_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating and cooling degree days per station and month, base 65 °F."""
    return daily.degree_days_monthly(_t(spark, data_dir, "readings"))


def rolling_30_day_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day mean temperature per station and reporting day."""
    return daily.rolling_mean(_t(spark, data_dir, "readings"), 30)


def weather_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per station and year with each weather event flagged."""
    return daily.weather_event_days(_t(spark, data_dir, "readings"))


def monthly_precipitation_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation and wet days per station and month."""
    return daily.monthly_precipitation(_t(spark, data_dir, "readings"))


# Monthly series.


def complete_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly temperatures per station, missing months filled with the normal."""
    return series.complete_series(_t(spark, data_dir, "readings"))


def spliced_site_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly temperature series per site of relocated or renamed stations."""
    return series.site_series(_t(spark, data_dir, "readings"), _t(spark, data_dir, "stations"))


def global_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide temperature anomaly per year, weighted by area."""
    return series.global_index(_t(spark, data_dir, "readings"), _t(spark, data_dir, "stations"))


def yearly_mean_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means as first published against those known now."""
    return series.yearly_mean_revisions(_t(spark, data_dir, "readings"))


# Distributions and approximate counts.


def station_reporting_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of the arrival lag per station and month."""
    return distribution.reporting_latency(_t(spark, data_dir, "readings"))


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature reports far from what the station measures in that calendar month."""
    return distribution.suspect_temperatures(_t(spark, data_dir, "readings"))


def approx_temp_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per station and year."""
    return distribution.temp_percentiles(_t(spark, data_dir, "readings"))


def exact_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median temperature per station and month."""
    return distribution.monthly_median(_t(spark, data_dir, "readings"))


def approx_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct reporting stations per UTC day."""
    return distribution.stations_per_day(_t(spark, data_dir, "readings"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct words per notes file."""
    return distribution.vocabulary_size(_t(spark, data_dir, "text_lines"))


# Reporting gaps.


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silence longer than 30 days between consecutive reports."""
    return gaps.reporting_gaps(_t(spark, data_dir, "readings"), 30.0)


def longest_reporting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest silence between consecutive reports per station."""
    return gaps.longest_gap(_t(spark, data_dir, "readings"))


# Data quality.


def precipitation_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation text split into amount and flag."""
    return quality.parse_precipitation(_t(spark, data_dir, "readings"))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes of reports that match no registered station."""
    return quality.orphans(_t(spark, data_dir, "readings"), _t(spark, data_dir, "stations"))


def station_registry_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality problems of the station registry."""
    return registry.registry_issues(_t(spark, data_dir, "stations"), _t(spark, data_dir, "countries"))


def station_activity_vs_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual first and last report against the declared period of record."""
    return quality.activity_vs_registry(_t(spark, data_dir, "readings"), _t(spark, data_dir, "stations"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and late rows per arrival day."""
    return quality.late_arrivals(_t(spark, data_dir, "readings"))


def measure_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values of every measure per station and year."""
    return quality.missing_profile(_t(spark, data_dir, "readings"))


def redelivered_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and corrections per delivered file."""
    return quality.redelivery_audit(_t(spark, data_dir, "readings"))


# Inventory.


def inventory_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide inventory as one row per station, year and month."""
    return inventory.unpivot(_t(spark, data_dir, "station_inventory"))


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed against delivered report counts per station and month."""
    return inventory.reconcile(_t(spark, data_dir, "station_inventory"), _t(spark, data_dir, "readings"))


# Requests.


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First reason each request cannot be served, or 'ok'."""
    v = requests.validate(_t(spark, data_dir, "requests"), _t(spark, data_dir, "stations"))
    return v.select("request_id", "status")


def duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resubmitted requests and the original they repeat."""
    return requests.resubmissions(_t(spark, data_dir, "requests"))


def request_demand_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per submission month, station and measure."""
    return requests.demand(_t(spark, data_dir, "requests"))


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of valid mean and deviation requests, written to a results
    table keyed by request and read back."""
    valid = requests.validate(_t(spark, data_dir, "requests"), _t(spark, data_dir, "stations"))
    answers = requests.answer(valid, _t(spark, data_dir, "readings"))
    target = new_location(spark, "request_results")
    add_batch(answers, target)
    return read_newest(spark, target, ["request_id", "year", "month"])


# Regression.


def station_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of temperature on dew point per station and year."""
    return regression.station_line(_t(spark, data_dir, "readings"))


def temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of temperature on dew point, pressure and wind, trained on
    years up to 2019 and scored on 2020 onwards; the model is saved."""
    return regression.fit_temperature_model(spark, _t(spark, data_dir, "readings"), new_location(spark, "temperature_model"))


# Station geography.


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest other registered station and its distance."""
    return spatial.nearest_station(_t(spark, data_dir, "stations"))


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of registered stations within one kilometre of each other."""
    return spatial.colocated_groups(spark, _t(spark, data_dir, "stations"))


def renamed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that went on under a new code, with the next code."""
    stations = _t(spark, data_dir, "stations")
    return registry.renamed_stations(stations, spatial.colocated_groups(spark, stations))


# Text statistics over the notes table.


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of the station notes."""
    return words.tokens(_t(spark, data_dir, "text_lines"))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per notes file."""
    return words.word_count_per_file(_t(spark, data_dir, "text_lines"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most frequent words, ties included."""
    return words.top_words(_t(spark, data_dir, "text_lines"), 20)


def least_squares_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lines answering valid least_squares requests."""
    valid = requests.validate(_t(spark, data_dir, "requests"), _t(spark, data_dir, "stations"))
    return requests.answer_least_squares(valid, _t(spark, data_dir, "readings"))


# Seasons, neighbours and what was known when.


def seasonal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, long-term trend and yearly cycle of each station's temperatures."""
    return seasons.seasonal_cycle(_t(spark, data_dir, "readings"))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more days that are unusually hot for place and season."""
    return seasons.heat_waves(_t(spark, data_dir, "readings"))


def station_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a station's series jumps against its neighbours."""
    return neighbours.break_points(_t(spark, data_dir, "readings"), _t(spark, data_dir, "stations"))


def estimated_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperatures with estimates from nearby stations, for known days too."""
    return neighbours.estimated_days(_t(spark, data_dir, "readings"), _t(spark, data_dir, "stations"))


def readings_known_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest report that had arrived when each request was submitted."""
    return asof.known_at_request(_t(spark, data_dir, "requests"), _t(spark, data_dir, "readings"))


# Figures for publication.


def extreme_rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rainfall that each station must expect once in 10 and once in 50 years."""
    return bulletins.return_levels(_t(spark, data_dir, "readings"))


def regional_climate_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly anomaly, rank and station records per world region."""
    return bulletins.regional_bulletin(_t(spark, data_dir, "readings"), _t(spark, data_dir, "stations"), _t(spark, data_dir, "countries"))


def climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped by their normal temperatures over the year."""
    return groups.climate_groups(_t(spark, data_dir, "readings"))
