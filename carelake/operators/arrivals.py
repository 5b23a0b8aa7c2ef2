"""How late scoring requests reach the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import utc
from carelake.operators.ordered import in_ranges, with_earlier


def score_request_lateness(arrivals: DataFrame, requests: DataFrame, scratch: str) -> DataFrame:
    """Per UTC day of arrival: arrivals, those after a later-stamped one, and the greatest lateness in seconds.

    Arrival order is ``landed_at``, then ``arrival_id``, over the whole table, so
    lateness carries over midnight.  Arrivals of unknown requests are left out.
    ``scratch`` is where the arrivals are stored in that order.
    """
    stamps = requests.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    stamped = arrivals.select("arrival_id", "landed_at", "request_id").join(stamps, "request_id").drop("request_id")
    order = [F.col("landed_at"), F.col("arrival_id")]
    seen = with_earlier(in_ranges(stamped, order, scratch), order, F.col("received_at"), F.max, F.greatest, "_latest")
    late = F.greatest(F.unix_micros("_latest") - F.unix_micros("received_at"), F.lit(0))
    return (seen.select(F.to_date(utc(F.col("landed_at"))).alias("day"), F.coalesce(late, F.lit(0)).alias("_late"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("_late") > 0).alias("late_arrivals"),
                 (F.max("_late") / F.lit(1e6)).alias("max_lateness_seconds"))
            .orderBy("day"))


# DuckDB SQL for the same result.
SCORE_REQUEST_LATENESS_SQL = """
WITH stamped AS (
    SELECT a.landed_at, a.arrival_id, r.received_at
    FROM score_arrivals a JOIN (SELECT request_id, min(received_at) AS received_at FROM score_requests GROUP BY request_id) r
      ON a.request_id = r.request_id),
seen AS (
    SELECT *, max(received_at) OVER (ORDER BY landed_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM stamped)
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS arrivals,
       count(*) FILTER (WHERE latest > received_at) AS late_arrivals,
       max(greatest(coalesce(epoch_us(latest) - epoch_us(received_at), 0), 0)) / 1e6 AS max_lateness_seconds
FROM seen GROUP BY day ORDER BY day
"""
