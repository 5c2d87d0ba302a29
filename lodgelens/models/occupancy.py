"""Forecast each listing's occupancy rate.

The model is trained to predict the last weeks of history from the weeks before them, and is then
applied to the full history.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.analyses.calendar import BLOCK_DAYS, build_day_bitmaps
from lodgelens.functions.numbers import clamp, bit_mask
from lodgelens.runtime.scratch import materialize

_BACKTEST_DAYS = 18

# Pseudo-count of days used to shrink a listing's occupancy rate towards the global rate.
_PRIOR_DAYS = 10


def forecast_occupancy(
    listings: DataFrame, calendar: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return id and the ``actual`` and ``forecast`` occupancy rate for ``days`` from ``start``.

    There is one row per listing with an observed day before ``start``. Later days are used only
    for ``actual``, which is null if the forecast window has no observations.
    """
    start_day = (start - date(1970, 1, 1)).days
    early_mask = _days_before_mask(start_day - _BACKTEST_DAYS)
    past_mask = _days_before_mask(start_day)
    period_masks = {
        "early": early_mask,
        "late": past_mask - early_mask,
        "past": past_mask,
        "ahead": _days_before_mask(start_day + days) - past_mask,
    }
    day_counts = [
        F.sum(F.bit_count(F.col(metric).bitwiseAND(mask))).alias(f"{metric}_{period}")
        for period, mask in period_masks.items()
        for metric in ("observed", "booked")
    ]
    histories = materialize(
        build_day_bitmaps(calendar)
        .groupBy("id")
        .agg(*day_counts)
        .where(F.col("observed_past") > 0)
        .join(listings.select("id", "price", "reviews_per_month"), "id")
    )

    is_training = (F.col("observed_early") > 0) & (F.col("observed_late") > 0)
    global_rate, n_training = histories.agg(
        F.try_divide(F.sum("booked_past"), F.sum("observed_past")),
        F.count_if(is_training),
    ).first()
    forecasts = _with_features(histories, "past", global_rate or 0.0)
    if n_training:
        training = _with_features(histories.where(is_training), "early", global_rate)
        regression = LinearRegression(
            weightCol="observed_late", regParam=0.001, solver="normal"
        )
        model = regression.fit(training.withColumn("label", _booked_share("late")))
        forecasts = model.transform(forecasts).withColumn("share", F.col("prediction"))
    forecast = F.round(clamp(F.col("share"), 0, 1), 4)
    actual = _booked_share("ahead")
    return forecasts.select("id", actual.alias("actual"), forecast.alias("forecast"))


def _days_before_mask(day: int) -> Column:
    """Return a bitmask of the days in a block that fall before ``day``."""
    return bit_mask(clamp(day - F.col("block") * BLOCK_DAYS, 0, BLOCK_DAYS)) - 1


def _booked_share(period: str) -> Column:
    return F.try_divide(f"booked_{period}", f"observed_{period}")


def _with_features(histories: DataFrame, period: str, global_rate: float) -> DataFrame:
    def log_transform(name: str) -> Column:
        return F.log1p(clamp(F.col(name), 0, 1e6))

    booked = F.col(f"booked_{period}")
    observed = F.col(f"observed_{period}")
    features = {
        "share": (booked + _PRIOR_DAYS * global_rate) / (observed + _PRIOR_DAYS),
        "log_price": log_transform("price"),
        "no_price": F.col("price").isNull().cast("double"),
        "log_rate": log_transform("reviews_per_month"),
        "no_rate": F.col("reviews_per_month").isNull().cast("double"),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(histories.withColumns(features))
