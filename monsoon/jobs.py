"""Every job by name: ``name -> function(spark, data_dir) -> DataFrame``.

Used by the command line (``python -m monsoon``) to run a job over a data directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from monsoon.models import weather as models
from monsoon.plans import climate, coursework, drought, flat, ingest, network, quality, revisions, sales, stations, storage, weather
from monsoon.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "monthly_district_summary": weather.run_monthly_district_summary,
    "highest_precipitation_month": weather.run_highest_precipitation_month,
    "monthly_precipitation_hours_summary": weather.run_monthly_precipitation_hours_summary,
    "wettest_district_month": weather.run_wettest_district_month,
    "top_temperate_cities": weather.run_top_temperate_cities,
    "seasonal_evapotranspiration": weather.run_seasonal_evapotranspiration,
    "monthly_high_radiation_pct": weather.run_monthly_high_radiation_pct,
    "hottest_months": weather.run_hottest_months,
    "weekly_max_hottest_months": weather.run_weekly_max_hottest_months,
    "flat_weather_build": flat.run_flat_weather_build,
    "top_districts_flat": flat.run_top_districts_flat,
    "seasonal_evapotranspiration_flat": flat.run_seasonal_evapotranspiration_flat,
    "district_high_radiation_pct": flat.run_district_high_radiation_pct,
    "peak_months": flat.run_peak_months,
    "weekly_max_peak_months": flat.run_weekly_max_peak_months,
    "district_mean_temperature": flat.run_district_mean_temperature,
    "decade_monthly_summary": flat.run_decade_monthly_summary,
    "weather_date_quarantine": quality.run_weather_date_quarantine,
    "weather_range_violations": quality.run_weather_range_violations,
    "weather_duplicate_records": quality.run_weather_duplicate_records,
    "station_day_conflicts": quality.run_station_day_conflicts,
    "orphan_observations": quality.run_orphan_observations,
    "location_id_conflicts": quality.run_location_id_conflicts,
    "city_name_variants": quality.run_city_name_variants,
    "late_arrivals": quality.run_late_arrivals,
    "observation_gaps": quality.run_observation_gaps,
    "station_coverage": quality.run_station_coverage,
    "weather_column_profile": quality.run_weather_column_profile,
    "weather_latest_revision": revisions.run_weather_latest_revision,
    "rolling_7day_precipitation": climate.run_rolling_7day_precipitation,
    "longest_dry_spell": climate.run_longest_dry_spell,
    "heatwave_events": climate.run_heatwave_events,
    "monthly_temperature_anomaly": climate.run_monthly_temperature_anomaly,
    "district_temperature_percentiles": climate.run_district_temperature_percentiles,
    "station_days_approx": climate.run_station_days_approx,
    "station_outlier_readings": climate.run_station_outlier_readings,
    "annual_rainfall_rank": climate.run_annual_rainfall_rank,
    "season_rainfall_totals": climate.run_season_rainfall_totals,
    "weather_code_frequency": climate.run_weather_code_frequency,
    "temperature_gap_fill": climate.run_temperature_gap_fill,
    "evapotranspiration_trend": climate.run_evapotranspiration_trend,
    "radiation_evapotranspiration_correlation": climate.run_radiation_evapotranspiration_correlation,
    "district_wet_day_frequency": climate.run_district_wet_day_frequency,
    "station_monthly_completeness": climate.run_station_monthly_completeness,
    "district_water_balance": climate.run_district_water_balance,
    "rain_onset_day": climate.run_rain_onset_day,
    "drought_index_3month": drought.run_drought_index_3month,
    "soil_water_balance": drought.run_soil_water_balance,
    "neighbour_temperature_check": network.run_neighbour_temperature_check,
    "station_temperature_breaks": network.run_station_temperature_breaks,
    "monthly_rain_map": network.run_monthly_rain_map,
    "heavy_rain_events": network.run_heavy_rain_events,
    "sales_table_load": sales.run_sales_table_load,
    "sales_primary_key_violations": sales.run_sales_primary_key_violations,
    "sales_range_partition_load": sales.run_sales_range_partition_load,
    "sales_partition_report": sales.run_sales_partition_report,
    "table_row_counts": sales.run_table_row_counts,
    "sales_by_country_year": sales.run_sales_by_country_year,
    "sales_year_over_year": sales.run_sales_year_over_year,
    "top_products_per_year": sales.run_top_products_per_year,
    "sales_keyed_upsert": sales.run_sales_keyed_upsert,
    "enroll_students": coursework.run_enroll_students,
    "student_email_duplicates": coursework.run_student_email_duplicates,
    "student_required_fields": coursework.run_student_required_fields,
    "course_credit_violations": coursework.run_course_credit_violations,
    "enrollment_orphans": coursework.run_enrollment_orphans,
    "course_enrollment_counts": coursework.run_course_enrollment_counts,
    "grade_distribution": coursework.run_grade_distribution,
    "coursework_snapshot_restore": coursework.run_coursework_snapshot_restore,
    "storage_usage_report": storage.run_storage_usage_report,
    "quota_report": storage.run_quota_report,
    "active_session_counts": storage.run_active_session_counts,
    "weather_csv_ingest": ingest.run_weather_csv_ingest,
    "weather_incremental_append": streaming.run_weather_incremental_append,
    "location_dimension_load": ingest.run_location_dimension_load,
    "station_rename_history": stations.run_station_rename_history,
    "observation_place_history": stations.run_observation_place_history,
    "weather_delivery_recall": revisions.run_weather_delivery_recall,
    "monthly_rain_restatement": revisions.run_monthly_rain_restatement,
    "student_transcript": coursework.run_student_transcript,
    "coursework_registry_load": coursework.run_coursework_registry_load,
    "student_identity_merge": coursework.run_student_identity_merge,
    "rain_next_day_classifier": models.run_rain_next_day_classifier,
    "daily_max_temperature_regression": models.run_daily_max_temperature_regression,
    "station_climate_clusters": models.run_station_climate_clusters,
}
