"""Water for crops: how unusual the rain of a season is, and what the soil still holds."""

from __future__ import annotations

from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.functions.distributions import gamma_normal_score
from monsoon.plans.revisions import latest_readings

#: Water that the soil holds for plants, in mm.
SOIL_CAPACITY_MM = 100.0


def drought_index_3month(latest: DataFrame) -> DataFrame:
    """The standardised precipitation index over three months, per station and month.

    ``rain_3m`` is compared with the station's other years in the same calendar month: ``spi`` is
    how many standard deviations it lies from the usual, -1 and below being dry. Rain follows a
    gamma distribution, with the share of rainless periods apart. Months without a reading make the
    three periods that hold them drop out; with fewer than two different amounts ``spi`` is null.
    """
    rain = F.col("precipitation_sum").try_cast("decimal(20,6)")  # exact sums, whatever the order
    monthly = (
        latest.where(rain >= 0)
        .groupBy("location_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
        .agg(F.sum(rain).alias("rain"))
    )
    three = Window.partitionBy("location_id").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-2, 0)
    periods = (
        monthly.select(
            "location_id", "year", "month",
            F.round(F.sum("rain").over(three), 1).cast("double").alias("rain_3m"),
            F.count("*").over(three).alias("months"),
        )
        .where("months = 3")
        .drop("months")
    )
    years = Window.partitionBy("location_id", "month")
    wet = F.when(F.col("rain_3m") > 0, F.col("rain_3m"))
    share = F.col("departure")
    fitted = (
        periods.select(
            "*",
            F.avg(F.when(F.col("rain_3m") == 0, 1.0).otherwise(0.0)).over(years).alias("dry_share"),
            F.avg(wet).over(years).alias("mean"),
            (F.min(wet).over(years) < F.max(wet).over(years)).alias("varied"),
        )
        .withColumn("departure", wet / F.col("mean") - 1)
        # the log of the mean less the mean of the logs, without taking near-equal numbers apart
        .withColumn("a", F.when(F.col("varied"), F.avg(share - F.log1p(share)).over(years)))
    )
    shape = F.try_divide(1 + F.sqrt(1 + 4 * F.col("a") / 3), 4 * F.col("a"))
    spi = gamma_normal_score(F.col("dry_share"), shape, F.col("mean") / shape, F.col("rain_3m"))
    return fitted.select("location_id", "year", "month", "rain_3m", spi.alias("spi"))


def soil_water_balance(latest: DataFrame, capacity_mm: float = SOIL_CAPACITY_MM) -> DataFrame:
    """Water left in the soil at each station at the end of each day, what ran off and what crops lacked.

    The soil starts full, gains rain and loses evapotranspiration; both readings count in hundredths
    of a millimetre, null and negative ones as 0. Days without a row leave it as it is. A day depends
    on the one before, so a task takes a station's whole record: one short row a day.
    """
    full = round(capacity_mm * 100)

    def hundredths(name: str):
        value = F.coalesce(F.col(name).try_cast("decimal(16,2)"), F.lit(0))
        return (F.greatest(value, F.lit(0)) * 100).cast("long")

    def balance(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("obs_date")
        change = days["gain"] - days["loss"]
        left = list(accumulate(change, lambda water, x: min(full, max(0, water + x)), initial=full))
        surplus = pd.Series(left[:-1], index=days.index) + change - left[1:]
        return pd.DataFrame(
            {
                "location_id": days["location_id"],
                "obs_date": days["obs_date"],
                "soil_water": pd.Series(left[1:], index=days.index) / 100,
                "runoff": surplus.clip(lower=0) / 100,
                "shortfall": (-surplus).clip(lower=0) / 100,
            }
        )

    days = latest.select(
        "location_id", "obs_date", hundredths("precipitation_sum").alias("gain"), hundredths("evapotranspiration").alias("loss")
    )
    return days.groupBy("location_id").applyInPandas(
        balance, "location_id long, obs_date date, soil_water double, runoff double, shortfall double"
    )


# --- jobs over a data directory --------------------------------------------------------------


def run_drought_index_3month(spark: SparkSession, data_dir: str) -> DataFrame:
    return drought_index_3month(latest_readings(spark, data_dir, "precipitation_sum"))


def run_soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return soil_water_balance(latest_readings(spark, data_dir, "precipitation_sum", "evapotranspiration"))
