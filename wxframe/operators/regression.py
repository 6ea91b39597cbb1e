"""Least-squares fits: per-station lines through built-in regression aggregates,
and one multivariate model trained with Spark ML."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.functions.measures import valid_value
from wxframe.operators.current import current_reports


def station_line(readings: DataFrame, y: str = "temp", x: str = "dewp") -> DataFrame:
    """Ordinary least-squares line ``y = intercept + slope * x`` per (station,
    year) over current reports where both are valid. ``regr_*`` are
    mergeable aggregates, so no group is ever materialised; slope and
    intercept are NULL for fewer than two pairs or a constant ``x``."""
    cur = current_reports(readings, ["year", y, x]).where(F.col("year").isNotNull())
    vy, vx = valid_value(y), valid_value(x)
    pairs = cur.where(vy.isNotNull() & vx.isNotNull()).select("id", "year", vy.alias("_y"), vx.alias("_x"))
    return pairs.groupBy("id", "year").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"),
    )


MODEL_FEATURES = ("dewp", "slp", "wdsp")


def model_rows(readings: DataFrame, features: tuple[str, ...] = MODEL_FEATURES, label: str = "temp") -> DataFrame:
    """Current reports where the label and all features are valid, with year."""
    cols = [label, *features]
    cur = current_reports(readings, ["year", *cols]).where(F.col("year").isNotNull())
    cond = F.lit(True)
    for c in cols:
        cond = cond & valid_value(c).isNotNull()
    return cur.where(cond).select("year", *cols)


def fit_temperature_model(
    spark: SparkSession,
    readings: DataFrame,
    model_path: str,
    last_train_year: int = 2019,
    first_test_year: int = 2020,
    features: tuple[str, ...] = MODEL_FEATURES,
    label: str = "temp",
) -> DataFrame:
    """Fit OLS with intercept of ``label`` on ``features`` over years up to
    ``last_train_year``, save the model to ``model_path`` and score it on
    years from ``first_test_year``.

    The normal-equation solver computes the Gram matrix in one distributed
    aggregation and solves the small system on the driver: an exact,
    unregularised fit in one pass over the data. Returns (term, value) rows:
    the intercept and coefficients, ``n_train``, ``n_test`` and ``test_rmse``.
    """
    from wxframe.session import checkpoint_root

    checkpoint_root(spark)
    # The rows feed the fit, the counts and the scoring: materialise them once.
    rows = model_rows(readings, features, label).checkpoint()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train = assembler.transform(rows.where(F.col("year") <= last_train_year))
    test = assembler.transform(rows.where(F.col("year") >= first_test_year))
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        fitIntercept=True,
        regParam=0.0,
        elasticNetParam=0.0,
        solver="normal",
        standardization=False,
    )
    model = lr.fit(train)
    model.write().save(model_path)
    coef = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(features, model.coefficients.toArray())
    ]
    scored = model.transform(test)
    metrics = scored.agg(
        F.count(F.lit(1)).cast("double").alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(label), 2))).alias("test_rmse"),
    )
    n_train = train.agg(F.count(F.lit(1)).cast("double").alias("value")).select(F.lit("n_train").alias("term"), "value")
    coefs = spark.createDataFrame(coef, "term string, value double")
    tail = metrics.select(
        F.inline(
            F.array(
                F.struct(F.lit("n_test").alias("term"), F.col("n_test").alias("value")),
                F.struct(F.lit("test_rmse").alias("term"), F.col("test_rmse").alias("value")),
            )
        )
    )
    return coefs.unionByName(n_train).unionByName(tail)
