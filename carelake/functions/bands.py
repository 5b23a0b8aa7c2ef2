"""Age and chronic-condition bands used by the member and cohort marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_band(age: Column) -> Column:
    """18-34 for 17..34, 35-49, 50-64, 65+ for 65..120; anything else or null is Unknown."""
    return (
        F.when(age.between(17, 34), "18-34")
        .when(age.between(35, 49), "35-49")
        .when(age.between(50, 64), "50-64")
        .when(age.between(65, 120), "65+")
        .otherwise("Unknown")
    )


def chronic_band(count: Column) -> Column:
    """0-1 for -1..1, 2-3, 4+ for 4..99; anything else or null is Unknown."""
    return (
        F.when(count.between(-1, 1), "0-1")
        .when(count.between(2, 3), "2-3")
        .when(count.between(4, 99), "4+")
        .otherwise("Unknown")
    )
