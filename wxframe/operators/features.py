"""Feature tables for Spark ML regression.

The feature table holds the yearly mean of a measure per station and exact
value of an auxiliary column, with the auxiliary value as a one-element ML
vector, the input a regression of the measure on that column needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.measures import valid_value
from wxframe.operators.stats import period_stat


def assemble(df: DataFrame, cols: Sequence[str], output_col: str = "features") -> DataFrame:
    """Append an ML vector of ``cols``. NULL and NaN inputs become NaN
    elements and the row is kept (``handleInvalid="keep"``); a non-numeric
    column is rejected when the plan is built."""
    assembler = VectorAssembler(inputCols=list(cols), outputCol=output_col, handleInvalid="keep")
    return assembler.transform(df)


def aux_mean(df: DataFrame, measure: str = "temp", aux: str = "dewp", ordered: bool = True) -> DataFrame:
    """Mean of ``measure`` per (year, station, exact ``aux`` value), no binning;
    all NaN values of ``aux`` form one group."""
    if aux in ("year", "id"):
        raise ValueError(f"auxiliary column {aux!r} is already a grouping key")
    return period_stat(df, measure, "avg", "year", by=[aux], ordered=ordered)


def monthly_aux_mean(df: DataFrame, measure: str = "temp", aux: str = "dewp", ordered: bool = True) -> DataFrame:
    """Mean of ``measure`` per (year, month, station, exact ``aux`` value): the
    grouping a monthly regression of the measure on ``aux`` starts from."""
    if aux in ("year", "month", "id"):
        raise ValueError(f"auxiliary column {aux!r} is already a grouping key")
    return period_stat(df, measure, "avg", "month", by=[aux], ordered=ordered)


def feature_table(df: DataFrame, measure: str = "temp", aux: str = "dewp", output_col: str = "features") -> DataFrame:
    """``aux_mean`` plus the one-element feature vector of ``aux``."""
    return assemble(aux_mean(df, measure, aux), [aux], output_col)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace an ML vector column by ``array<double>`` for plain consumers."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: the table's row count. Column pruning removes the
    vector, mean and sort from the plan, leaving a distinct-key count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def predicted_means(df: DataFrame, measure: str = "temp", aux: str = "dewp") -> DataFrame:
    """Each feature row (mean of ``measure`` per year, station and exact ``aux``
    value, valid values only) with the mean that a least-squares line through
    the station's rows of earlier years predicts; NULL with fewer than two such
    rows or a single ``aux`` value among them.

    The lines come from one set of moments per station and year, so the window
    over earlier years stays small however many values a station reports.
    """
    known = df.where(F.col("id").isNotNull() & F.col("year").isNotNull() & valid_value(measure).isNotNull() & valid_value(aux).isNotNull())
    rows = aux_mean(known, measure, aux, ordered=False)
    x = F.col(aux)
    years = rows.groupBy("inventoryId", "year").agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.avg(x).alias("x"),
            F.avg("avg").alias("y"),
            F.var_pop(x).alias("xx"),
            F.covar_pop(x, "avg").alias("xy"),
            F.min(x).alias("low"),
            F.max(x).alias("high"),
        ).alias("of")
    )
    earlier = F.collect_list("of").over(Window.partitionBy("inventoryId").orderBy("year").rangeBetween(Window.unboundedPreceding, -1))
    total = lambda value: F.aggregate("earlier", F.lit(0.0), lambda s, e: s + e["n"] * value(e))
    lines = (
        years.select("inventoryId", "year", earlier.alias("earlier"))
        .withColumn("n_train", F.aggregate("earlier", F.lit(0).cast("long"), lambda s, e: s + e["n"]))
        .withColumns({"mx": total(lambda e: e["x"]) / F.nullif("n_train", F.lit(0)), "my": total(lambda e: e["y"]) / F.nullif("n_train", F.lit(0))})
        .withColumns(
            {
                "xx": total(lambda e: e["xx"] + (e["x"] - F.col("mx")) * (e["x"] - F.col("mx"))),
                "xy": total(lambda e: e["xy"] + (e["x"] - F.col("mx")) * (e["y"] - F.col("my"))),
            }
        )
        .withColumn("slope", F.when(F.array_max("earlier.high") > F.array_min("earlier.low"), F.col("xy") / F.nullif("xx", F.lit(0.0))))
        .select("inventoryId", "year", "n_train", "mx", "my", "slope")
    )
    predicted = F.col("my") + F.col("slope") * (x - F.col("mx"))
    return rows.join(lines, ["inventoryId", "year"]).select("year", "inventoryId", aux, "avg", "n_train", predicted.alias("predicted_avg"))
