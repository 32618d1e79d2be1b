"""Whether mobility and online activity improve forecasts of next week's cases.

Three linear models are tested week by week: each is fitted to all earlier weeks
and predicts the next one. A fit needs only sums of products of the features,
and those of a week add to those before it. So the whole table is read once for
all fits, and a later week never touches an earlier one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.plans.forecast_panel import forecast_panel_build
from countypulse.session import cut_lineage
from countypulse.sources.tables import MEASURE_COLUMNS

CASES = ["new_cases", "neighbor_cases"]
MOBILITY = [f"mobility_{k}" for k in range(len(MEASURE_COLUMNS))]
MODELS = {"cases": CASES, "mobility": CASES + MOBILITY, "activity": [*CASES, *MOBILITY, "links"]}
COEFFICIENTS = "week int, model string, intercept double, coefficients array<double>"


def forecast_rows(panel: DataFrame) -> DataFrame:
    """Rows with known cases and target, all counts on a logarithmic scale."""

    def log(c: str):
        return F.log1p(F.greatest(c, F.lit(0)).cast("double")).alias(c)

    known = panel.where("new_cases IS NOT NULL AND target IS NOT NULL")
    moves = [F.col("mobility")[k].alias(c) for k, c in enumerate(MOBILITY)]
    return known.select("week", log("target"), *map(log, CASES), *moves, log("links"))


def fit_weekly(rows: DataFrame, models: dict[str, list[str]] = MODELS, penalty: float = 1.0) -> list[tuple]:
    """(week, model, intercept, coefficients) for every week that has earlier rows.

    Minimises squared errors plus ``penalty`` times the squared coefficients. One
    row of sums per week comes to the driver, whatever the size of the table.
    """
    names = list(dict.fromkeys(c for own in models.values() for c in own))
    terms = [F.lit(1.0), *map(F.col, names), F.col("target")]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = rows.groupBy("week").agg(*(F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in pairs)).orderBy("week").collect()
    total, out = np.zeros((len(terms), len(terms))), []
    for k, week in enumerate(sums):
        if k:
            for model, own in models.items():
                at = [0, *(names.index(c) + 1 for c in own)]
                left = total[np.ix_(at, at)] + penalty * np.diag([0.0] + [1.0] * len(own))
                found = np.linalg.solve(left, total[at, -1])
                out.append((week.week, model, float(found[0]), [float(v) for v in found[1:]]))
        for i, j in pairs:
            total[i, j] = total[j, i] = total[i, j] + week[f"p{i}_{j}"]
    return out


def forecast_errors(rows: DataFrame, fits: DataFrame, models: dict[str, list[str]] = MODELS) -> DataFrame:
    """``week, model, counties, rmse`` of every fit on the rows of its week."""
    guess = F.lit(None).cast("double")
    for model, own in models.items():
        line = sum((F.col("coefficients")[k] * F.col(c) for k, c in enumerate(own)), F.col("intercept"))
        guess = F.when(F.col("model") == model, line).otherwise(guess)
    tested = rows.join(F.broadcast(fits), "week")  # one row per week and model
    error = F.pow(guess - F.col("target"), 2)
    return tested.groupBy("week", "model").agg(F.count("*").alias("counties"), F.sqrt(F.avg(error)).alias("rmse"))


def _backtest(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = cut_lineage(forecast_rows(panel))
    fits = panel.sparkSession.createDataFrame(fit_weekly(rows), COEFFICIENTS)
    return fits, forecast_errors(rows, fits)


def activity_forecast_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each model in each week of 2020; lower is better."""
    return _backtest(forecast_panel_build(spark, data_dir))[1]


def write_forecast_gain(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the errors and, beside them, the coefficients per model and week."""
    fits, errors = _backtest(forecast_panel_build(spark, data_dir))
    fits.write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    errors.write.mode("overwrite").parquet(f"{out_dir}/errors")
