"""Weekly backtests against a direct fit per week."""

import math

import numpy as np
from pyspark.sql import functions as F

from countypulse.plans.forecast_gain import COEFFICIENTS, MODELS, activity_forecast_gain, fit_weekly, forecast_errors, forecast_rows, write_forecast_gain
from countypulse.plans.forecast_panel import forecast_panel_build
from tests.conftest import data_dir


def direct(rows, own, week):
    """Solve one week's least squares problem; the penalty is one more row per coefficient."""
    earlier = [r for r in rows if r.week < week]
    x = np.array([[1.0, *(r[c] for c in own)] for r in earlier])
    x = np.vstack([x, np.eye(len(own) + 1)[1:]])
    y = np.array([r.target for r in earlier] + [0.0] * len(own))
    return np.linalg.lstsq(x, y, rcond=None)[0]


def test_every_week_equals_a_direct_fit(spark, scratch):
    folder = data_dir("sf0.001")
    rows = forecast_rows(forecast_panel_build(spark, folder)).collect()
    weeks = sorted({r.week for r in rows})
    got = {(r.week, r.model): r for r in activity_forecast_gain(spark, folder).collect()}
    assert got.keys() == {(w, m) for w in weeks[1:] for m in MODELS}
    for (week, model), r in got.items():
        found, own = direct(rows, MODELS[model], week), [x for x in rows if x.week == week]
        errors = [found @ [1.0, *(x[c] for c in MODELS[model])] - x.target for x in own]
        assert r.counties == len(own)
        assert math.isclose(r.rmse, math.sqrt(np.mean(np.square(errors))), rel_tol=1e-6)
    write_forecast_gain(spark, folder, f"{scratch}/gain")
    assert spark.read.parquet(f"{scratch}/gain/coefficients").count() == spark.read.parquet(f"{scratch}/gain/errors").count() == len(got)


def test_later_weeks_change_no_earlier_fit(spark):
    rows = forecast_rows(forecast_panel_build(spark, data_dir("sf0.001"))).cache()
    week = rows.agg(F.max("week")).first()[0]
    changed = rows.withColumn("target", F.when(F.col("week") == week, 99.0).otherwise(F.col("target")))
    assert fit_weekly(rows) == fit_weekly(changed)
    assert forecast_errors(rows.limit(0), spark.createDataFrame([], COEFFICIENTS)).count() == 0
