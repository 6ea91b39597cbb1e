"""Declared schemas of the delivered data.

Declaring them avoids an inference pass over the input and keeps station codes
as text, so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("report_type", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("dewp", T.DoubleType()),
        T.StructField("slp", T.DoubleType()),
        T.StructField("visib", T.DoubleType()),
        T.StructField("wdsp", T.DoubleType()),
        T.StructField("gust", T.DoubleType()),
        T.StructField("prcp", T.StringType()),
        T.StructField("sndp", T.DoubleType()),
        T.StructField("frshtt", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
# Validated reports: the reason of a rejection, and the table they went to.
VALIDATED_SCHEMA = T.StructType(
    [*READINGS_SCHEMA.fields, T.StructField("reject_reason", T.StringType()), T.StructField("outcome", T.StringType())]
)
# Reports loaded under repaired station codes.
REPAIRED_SCHEMA = T.StructType([*READINGS_SCHEMA.fields, T.StructField("station_id", T.StringType()), T.StructField("outcome", T.StringType())])

READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

MONTH_COLUMNS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("usaf", T.StringType()),
        T.StructField("wban", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
    + [T.StructField(m, T.IntegerType()) for m in MONTH_COLUMNS]
)

# CSV text format of timestamps: microseconds and an explicit offset, so that
# writing and reading back is exact under any session time zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
