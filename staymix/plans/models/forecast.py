"""Forecast daily check-ins per destination."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.numbers import total, zero_if_null
from staymix.plans.demand.occupancy import TRAILING_DAYS, daily_check_ins
from staymix.sources.scratch import store
from staymix.sources.tables import Tables


def _sum_weighted_check_ins(condition: Column, weight: Column | int = 1) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("check_ins") * weight)))


def _compute_weekly_levels(history: DataFrame, decay: float) -> DataFrame:
    """Compute each destination's `level`: its weighted median weekly total, counting empty weeks after its first."""
    window = Window.partitionBy("srch_destination_id")
    weight = F.pow(F.lit(decay), F.col("weeks_ago") - 1)
    total_weight = (1 - F.pow(F.lit(decay), F.max("weeks_ago").over(window))) / (
        1 - decay
    )
    cumulative_weight = F.sum(weight).over(window.orderBy(F.desc("total")))
    weekly = history.groupBy("srch_destination_id", "weeks_ago").agg(
        F.sum("check_ins").alias("total")
    )
    candidates = weekly.withColumn(
        "total",
        F.when(2 * cumulative_weight >= total_weight, F.col("total")).otherwise(0),
    )
    return candidates.groupBy("srch_destination_id").agg(F.max("total").alias("level"))


def forecast_check_ins(
    daily: DataFrame, start: date, horizon: int = 14, decay: float = 0.85
) -> DataFrame:
    """Forecast `horizon` days from `start` using all earlier `daily_check_ins`, and include actuals for comparison.

    A destination's level is the weighted median of its weekly totals, which is robust to holidays and one-off events.
    Weights shrink by a factor of `decay` per week of age. The level is distributed over the week using global
    day-of-week shares, since most destinations have too little data to estimate their own seasonality. `baseline` is
    the trailing daily mean.
    """
    offset = F.col("offset")
    daily = store(
        daily.withColumn("offset", F.datediff("day", F.lit(start))).filter(
            offset < horizon
        ),
        "daily-check-ins",
    )
    history = daily.filter(offset < 0).withColumn("weeks_ago", F.ceil(-offset / 7))
    weight = F.pow(F.lit(decay), F.col("weeks_ago") - 1)
    weekday_totals = [
        _sum_weighted_check_ins(F.pmod(offset, F.lit(7)) == weekday, weight) + 1
        for weekday in range(7)
    ]
    weekday_shares = history.select(
        F.array(*(count / total(weekday_totals) for count in weekday_totals))
    ).scalar()

    destinations = daily.groupBy("srch_destination_id").agg(
        (
            _sum_weighted_check_ins(offset.between(-TRAILING_DAYS, -1)) / TRAILING_DAYS
        ).alias("baseline"),
        F.array(
            *(
                _sum_weighted_check_ins(offset == days_ahead)
                for days_ahead in range(horizon)
            )
        ).alias("actuals"),
    )
    return (
        destinations.join(_compute_weekly_levels(history, decay), "srch_destination_id")
        .select(
            "srch_destination_id",
            "baseline",
            "level",
            F.posexplode("actuals").alias("offset", "actual"),
        )
        .select(
            "srch_destination_id",
            F.date_add(F.lit(start), offset).alias("day"),
            "actual",
            "baseline",
            (F.col("level") * F.get(weekday_shares, offset % 7)).alias("forecast"),
        )
    )


def checkin_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2017, 2, 1)
) -> DataFrame:
    """Return a two-week forecast of daily check-ins per destination, alongside the actuals."""
    return forecast_check_ins(daily_check_ins(Tables(spark, data_dir).bookings), start)
