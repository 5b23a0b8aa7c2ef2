"""Risk buckets of the readmission score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def risk_bucket(probability: Column) -> Column:
    """low below 0.3, medium below 0.6, otherwise high (on the unrounded probability)."""
    return F.when(probability < 0.3, "low").when(probability < 0.6, "medium").otherwise("high")
