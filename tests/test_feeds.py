"""CSV feeds: headers with units, any column order, unreadable numbers, text kept as it was."""

import pytest

from monsoon.plans.feeds import column_name, land_feed, read_feed


def test_header_names():
    assert column_name("shortwave_radiation_sum (MJ/m²)") == "shortwave_radiation_sum"
    assert column_name("\ufeffdate") == "date_col"


def test_feed_files_are_read_by_their_own_headers(spark, tmp_path):
    # made-up records with a padded, quoted, broken and empty text
    feed = tmp_path / "feed"
    (feed / "b").mkdir(parents=True)
    (feed / "a.csv").write_text('location_id,date,apparent_temperature_max (C),temperature_2m_max (C),sunrise\n1,1/2/2020,40,30.5," a\nb "\n1,1/2/2020,,N/A,""\n')
    (feed / "b" / "b.csv").write_text('temperature_2m_max (C),other,date,location_id,sunrise\n31,x,N/A,2,\n')
    got = land_feed(spark, str(feed), str(tmp_path / "table")).orderBy("location_id", "unreadable").collect()
    assert [(r.location_id, r.date_col, str(r.obs_date), r.temperature_2m_max, r.apparent_temperature_max, r.sunrise, r.unreadable) for r in got] == [
        (1, "1/2/2020", "2020-01-02", 30.5, 40.0, " a\nb ", 0),
        (1, "1/2/2020", "2020-01-02", None, None, "", 1),
        (2, "N/A", "None", 31.0, None, None, 0),
    ]


def test_feed_without_a_date_column_is_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("location_id,rain_sum\n1,2\n")
    with pytest.raises(ValueError, match="date column"):
        read_feed(spark, str(tmp_path))
