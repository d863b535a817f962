"""Climate analyses per station and district.

Most read the clean latest-revision table (one row per station and day), which bounds every
per-station window by the length of that station's record; re-sent revisions never pile up in
one task. The rest read the landed observations joined to the station dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.functions.seasons import season_name, season_year
from monsoon.operators.joins import join_dimension
from monsoon.operators.runs import day_runs
from monsoon.operators.topk import top_k_per_group
from monsoon.plans.revisions import latest_readings
from monsoon.sources.tables import read_table

DRY_DAY_MM = 1.0  # a day with less precipitation than this is dry
WET_DAY_MM = 1.0  # a day with at least this much precipitation is wet
HOT_DAY_C = 35.0
PERCENTILE_ACCURACY = 10_000  # relative rank error of percentile_approx is 1 / accuracy
APPROX_DISTINCT_RSD = 0.02  # relative standard deviation of the distinct-count sketch


def _by_station(order: str = "obs_date") -> Window:
    return Window.partitionBy("location_id").orderBy(order)


def rolling_7day_precipitation(latest: DataFrame) -> DataFrame:
    """Per station and day: precipitation over that day and the six calendar days before it
    (missing days contribute nothing), and how many station-days the window holds."""
    w = Window.partitionBy("location_id").orderBy(F.unix_date("obs_date")).rangeBetween(-6, 0)
    return latest.select(
        "location_id",
        "obs_date",
        F.sum("precipitation_sum").over(w).alias("precip_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


def longest_dry_spell(latest: DataFrame, dry_below: float = DRY_DAY_MM) -> DataFrame:
    """Per station, the longest run of consecutive dry days (earliest on ties)."""
    dry = F.col("precipitation_sum").isNotNull() & (F.col("precipitation_sum") < dry_below)
    runs = day_runs(latest, "location_id", "obs_date", dry)
    best = top_k_per_group(runs, ["location_id"], [F.col("days").desc(), F.col("start_day").asc()], 1)
    return best.select("location_id", F.col("start_day").alias("spell_start"), F.col("days").alias("spell_days"))


def heatwave_events(latest: DataFrame, threshold: float = HOT_DAY_C, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a maximum of ``threshold`` or more."""
    hot = F.col("temperature_2m_max") >= threshold
    runs = day_runs(latest, "location_id", "obs_date", hot, [F.max("temperature_2m_max").alias("peak_temp")])
    return runs.filter(F.col("days") >= min_days).select("location_id", "start_day", "end_day", "days", "peak_temp")


def monthly_temperature_anomaly(latest: DataFrame) -> DataFrame:
    """Each station-month's mean temperature against the station's mean for that calendar month."""
    monthly = (
        latest.groupBy("location_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
        .agg(F.avg("temperature_2m_mean").alias("month_mean"))
        .filter(F.col("month_mean").isNotNull())
    )
    clim = F.avg("month_mean").over(Window.partitionBy("location_id", "month"))
    out = monthly.withColumn("climatology", clim)
    return out.withColumn("anomaly", F.col("month_mean") - F.col("climatology"))


def district_temperature_percentiles(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the daily maximum per district.

    ``percentile_approx`` keeps a mergeable sketch per task, so a district of any size is
    summarised without sorting its readings in one place.
    """
    obs = weather.select("location_id", "temperature_2m_max").filter(F.col("temperature_2m_max").isNotNull())
    joined = join_dimension(obs, locations.select("location_id", "city_name"), "location_id")
    q = F.percentile_approx("temperature_2m_max", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    per = joined.groupBy(F.col("city_name").alias("district")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("district", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def station_days_approx(weather: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per station: exact rows and an approximate count of distinct day texts (HyperLogLog++)."""
    rows = weather.filter(F.col("location_id").isNotNull() & F.col("date_col").isNotNull())
    return rows.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("date_col", rsd).alias("approx_days")
    )


def station_outlier_readings(latest: DataFrame, k_sigma: float = 4.0, min_values: int = 30) -> DataFrame:
    """Daily maxima more than ``k_sigma`` sample deviations from their station's calendar-month
    mean (all years pooled), for station-months with at least ``min_values`` readings."""
    w = Window.partitionBy("location_id", F.month("obs_date"))
    t = F.col("temperature_2m_max")
    stats = latest.select(
        "location_id",
        "obs_date",
        "temperature_2m_max",
        F.count(t).over(w).alias("_n"),
        F.avg(t).over(w).alias("_mu"),
        F.stddev_samp(t).over(w).alias("_sd"),
    )
    z = (t - F.col("_mu")) / F.col("_sd")
    flagged = stats.filter(
        (F.col("_n") >= min_values) & (F.col("_sd") > 0) & (F.abs(t - F.col("_mu")) > k_sigma * F.col("_sd"))
    )
    return flagged.select("location_id", "obs_date", "temperature_2m_max", z.alias("z"))


def annual_rainfall_rank(latest: DataFrame, locations: DataFrame) -> DataFrame:
    """Districts ranked (dense, 1 = wettest) by total yearly precipitation within each year."""
    obs = latest.select("location_id", "obs_date", "precipitation_sum")
    joined = join_dimension(obs, locations.select("location_id", "city_name"), "location_id")
    totals = (
        joined.groupBy(F.year("obs_date").alias("year"), F.col("city_name").alias("district"))
        .agg(F.sum("precipitation_sum").alias("total_precipitation"))
        .filter(F.col("total_precipitation").isNotNull())
    )
    rank = F.dense_rank().over(Window.partitionBy("year").orderBy(F.col("total_precipitation").desc()))
    return totals.withColumn("rank", rank.cast("int"))


def season_rainfall_totals(latest: DataFrame, locations: DataFrame) -> DataFrame:
    """Rainfall per district, season (Maha: September-March, Yala: April-August) and season
    year; a Maha season spanning the year end is labelled with its starting year."""
    obs = latest.select("location_id", "obs_date", "precipitation_sum")
    joined = join_dimension(obs, locations.select("location_id", "city_name"), "location_id")
    m = F.month("obs_date")
    rows = joined.select(
        F.col("city_name").alias("district"),
        season_name(m).alias("season"),
        season_year(F.year("obs_date"), m).alias("season_year"),
        "precipitation_sum",
    )
    return rows.groupBy("district", "season", "season_year").agg(
        F.sum("precipitation_sum").alias("total_precipitation"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("precipitation_sum") >= WET_DAY_MM).alias("wet_days"),
    )


def weather_code_frequency(latest: DataFrame) -> DataFrame:
    """Days per year, month and weather code, and their share of the month's station-days."""
    counts = latest.groupBy(
        F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "weather_code"
    ).agg(F.count(F.lit(1)).alias("days"))
    total = F.sum("days").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", F.col("days") / total)


def temperature_gap_fill(latest: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Every calendar day of each station's record with a daily maximum: the reading, or a
    straight-line interpolation between the nearest earlier and later readings when they are
    at most ``max_gap_days`` apart, else null.

    One window pass per station finds, for every station-day row, the last reading up to it,
    the first reading after it and the next station-day; the missing calendar days up to that
    next row are then generated from the row itself, so no calendar table is joined.
    """
    t = F.col("temperature_2m_max")
    w = _by_station()
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    # "First reading after this row" as a running frame over the reversed order: a frame
    # ending at unbounded following would be recomputed for every row.
    after = Window.partitionBy("location_id").orderBy(F.col("obs_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    anchored = latest.select(
        "location_id",
        "obs_date",
        t.alias("reading"),
        F.last(t, ignorenulls=True).over(upto).alias("prev_val"),
        F.last(F.when(t.isNotNull(), F.col("obs_date")), ignorenulls=True).over(upto).alias("prev_day"),
        F.last(t, ignorenulls=True).over(after).alias("next_val"),
        F.last(F.when(t.isNotNull(), F.col("obs_date")), ignorenulls=True).over(after).alias("next_day"),
        F.lead("obs_date").over(w).alias("next_row_day"),
    )
    last_day = F.coalesce(F.date_sub("next_row_day", 1), F.col("obs_date"))
    days = anchored.withColumn("day", F.explode(F.sequence("obs_date", last_day)))
    own = (F.col("day") == F.col("obs_date")) & F.col("reading").isNotNull()
    span = F.datediff("next_day", "prev_day")
    interpolated = F.when(
        F.col("prev_day").isNotNull() & F.col("next_day").isNotNull() & (span <= max_gap_days),
        F.col("prev_val") + (F.col("next_val") - F.col("prev_val")) * F.datediff("day", "prev_day") / span,
    )
    return days.select(
        "location_id",
        "day",
        F.when(own, F.col("reading")).otherwise(interpolated).alias("temp_max"),
        (~own & interpolated.isNotNull()).alias("filled"),
    )


def evapotranspiration_trend(latest: DataFrame, min_years: int = 3) -> DataFrame:
    """Per station with at least ``min_years`` years: the least-squares slope of the yearly
    mean evapotranspiration against the year."""
    yearly = (
        latest.groupBy("location_id", F.year("obs_date").alias("year"))
        .agg(F.avg("evapotranspiration").alias("year_mean"))
        .filter(F.col("year_mean").isNotNull())
    )
    per = yearly.groupBy("location_id").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.regr_slope("year_mean", F.col("year").cast("double")).alias("slope_per_year"),
    )
    return per.filter(F.col("years") >= min_years)


def radiation_evapotranspiration_correlation(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Per district: pairs of radiation and evapotranspiration readings and their Pearson
    correlation (null below two pairs or with zero variance)."""
    obs = weather.select("location_id", "shortwave_radiation_sum", "evapotranspiration").filter(
        F.col("shortwave_radiation_sum").isNotNull() & F.col("evapotranspiration").isNotNull()
    )
    joined = join_dimension(obs, locations.select("location_id", "city_name"), "location_id")
    x, y = F.col("shortwave_radiation_sum"), F.col("evapotranspiration")
    per = joined.groupBy(F.col("city_name").alias("district")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr(x, y).alias("_r"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return per.select("district", "pairs", F.when(defined, F.col("_r")).alias("pearson"))


def district_wet_day_frequency(latest: DataFrame, locations: DataFrame, wet_from: float = WET_DAY_MM) -> DataFrame:
    """Per district and calendar month (all years pooled): station-days with a precipitation
    reading, wet days among them (at least ``wet_from`` mm) and the share of wet days, the
    chance of rain on a day of that month."""
    obs = latest.select("location_id", "obs_date", "precipitation_sum").filter(F.col("precipitation_sum").isNotNull())
    joined = join_dimension(obs, locations.select("location_id", "city_name"), "location_id")
    per = joined.groupBy(F.col("city_name").alias("district"), F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("precipitation_sum") >= wet_from).alias("wet_days")
    )
    return per.withColumn("wet_share", F.col("wet_days") / F.col("days"))


def district_water_balance(latest: DataFrame, locations: DataFrame) -> DataFrame:
    """Per district, year and month: total precipitation and total reference
    evapotranspiration over station-days with both readings, and the balance between them
    (negative when crops need irrigation)."""
    obs = latest.select("location_id", "obs_date", "precipitation_sum", "evapotranspiration").filter(
        F.col("precipitation_sum").isNotNull() & F.col("evapotranspiration").isNotNull()
    )
    joined = join_dimension(obs, locations.select("location_id", "city_name"), "location_id")
    per = joined.groupBy(
        F.col("city_name").alias("district"), F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("precipitation_sum").alias("precipitation"),
        F.sum("evapotranspiration").alias("evapotranspiration"),
    )
    return per.withColumn("balance", F.col("precipitation") - F.col("evapotranspiration"))


ONSET_SPELL_DAYS = 5
ONSET_SPELL_MM = 25.0
ONSET_FROM_MONTH = 4  # the south-west monsoon (Yala) rains start from April


def rain_onset_day(
    latest: DataFrame,
    spell_days: int = ONSET_SPELL_DAYS,
    spell_mm: float = ONSET_SPELL_MM,
    from_month: int = ONSET_FROM_MONTH,
) -> DataFrame:
    """Per station and year: the first wet day (at least 1 mm) on or after the first of
    ``from_month`` that opens ``spell_days`` calendar days with at least ``spell_mm`` of rain
    in total (missing days add nothing), with that total. Years without such a day are left
    out. The forward window is bounded, so it costs one pass per station."""
    ahead = Window.partitionBy("location_id").orderBy(F.unix_date("obs_date")).rangeBetween(0, spell_days - 1)
    rows = latest.select(
        "location_id", "obs_date", "precipitation_sum", F.sum("precipitation_sum").over(ahead).alias("spell_total")
    )
    starts = rows.filter(
        (F.month("obs_date") >= from_month)
        & (F.col("precipitation_sum") >= WET_DAY_MM)
        & (F.col("spell_total") >= spell_mm)
    )
    first = starts.groupBy("location_id", F.year("obs_date").alias("year")).agg(
        F.min(F.struct("obs_date", "spell_total")).alias("_first")
    )
    return first.select(
        "location_id", "year", F.col("_first.obs_date").alias("onset_day"), F.col("_first.spell_total").alias("spell_total")
    )


def station_monthly_completeness(latest: DataFrame) -> DataFrame:
    """Per station, year and month: observed days and the share of the month's calendar days."""
    per = latest.groupBy("location_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("observed_days"), F.max(F.last_day("obs_date")).alias("_last")
    )
    return per.select(
        "location_id", "year", "month", "observed_days", (F.col("observed_days") / F.dayofmonth("_last")).alias("completeness")
    )


# --- jobs over a data directory --------------------------------------------------------------


def run_rolling_7day_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_precipitation(latest_readings(spark, data_dir, "precipitation_sum"))


def run_longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_dry_spell(latest_readings(spark, data_dir, "precipitation_sum"))


def run_heatwave_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return heatwave_events(latest_readings(spark, data_dir, "temperature_2m_max"))


def run_monthly_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_temperature_anomaly(latest_readings(spark, data_dir, "temperature_2m_mean"))


def run_district_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_temperature_percentiles(
        read_table(spark, data_dir, "weather_obs"), read_table(spark, data_dir, "locations")
    )


def run_station_days_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_days_approx(read_table(spark, data_dir, "weather_obs"))


def run_station_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_outlier_readings(latest_readings(spark, data_dir, "temperature_2m_max"))


def run_annual_rainfall_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_rainfall_rank(latest_readings(spark, data_dir, "precipitation_sum"), read_table(spark, data_dir, "locations"))


def run_season_rainfall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_rainfall_totals(latest_readings(spark, data_dir, "precipitation_sum"), read_table(spark, data_dir, "locations"))


def run_weather_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_code_frequency(latest_readings(spark, data_dir, "weather_code"))


def run_temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_gap_fill(latest_readings(spark, data_dir, "temperature_2m_max"))


def run_evapotranspiration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return evapotranspiration_trend(latest_readings(spark, data_dir, "evapotranspiration"))


def run_radiation_evapotranspiration_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return radiation_evapotranspiration_correlation(
        read_table(spark, data_dir, "weather_obs"), read_table(spark, data_dir, "locations")
    )


def run_district_wet_day_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_wet_day_frequency(latest_readings(spark, data_dir, "precipitation_sum"), read_table(spark, data_dir, "locations"))


def run_station_monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_monthly_completeness(latest_readings(spark, data_dir))


def run_district_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_water_balance(latest_readings(spark, data_dir, "precipitation_sum", "evapotranspiration"), read_table(spark, data_dir, "locations"))


def run_rain_onset_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain_onset_day(latest_readings(spark, data_dir, "precipitation_sum"))
