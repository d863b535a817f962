"""Agricultural seasons of the island: Maha (north-east monsoon) and Yala (south-west monsoon)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season labels of the per-district evapotranspiration report.
MAHA_LABEL = "Maha Season (Sep-Mar)"
YALA_LABEL = "Yala Season (Apr-Aug)"
UNKNOWN_LABEL = "Unknown"
# Season labels of the flat-layout report.
MAHA_FLAT_LABEL = "September-March"
YALA_FLAT_LABEL = "April-August"

MAHA_MONTHS = [9, 10, 11, 12, 1, 2, 3]
YALA_MONTHS = [4, 5, 6, 7, 8]


def season_label(month: Column) -> Column:
    """Maha for September-March, Yala for April-August, Unknown for anything else or null."""
    return (
        F.when(month.isin(MAHA_MONTHS), F.lit(MAHA_LABEL))
        .when(month.isin(YALA_MONTHS), F.lit(YALA_LABEL))
        .otherwise(F.lit(UNKNOWN_LABEL))
    )


def flat_season_label(month: Column) -> Column:
    """Two labels only: September-March, else April-August (a bad month included)."""
    return F.when(month.isin(MAHA_MONTHS), F.lit(MAHA_FLAT_LABEL)).otherwise(F.lit(YALA_FLAT_LABEL))


def season_name(month: Column) -> Column:
    """``Maha`` or ``Yala`` for a valid month, else null."""
    return F.when(month.isin(MAHA_MONTHS), F.lit("Maha")).when(month.isin(YALA_MONTHS), F.lit("Yala"))


def season_year(year: Column, month: Column) -> Column:
    """The year a season is labelled with: Maha from September of Y to March of Y+1 is Y."""
    return F.when(month <= 3, year - 1).otherwise(year)
