"""Expose readings as temporary views for querying with Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_millis

from dewpoint.operators.enrich import with_type_name
from dewpoint.schemas import MEASURES, READING_FIELDS

# `median(humidity)` is equivalent and shorter, but buffers each group's distinct values in memory.
# Counting by value first lets Spark partially aggregate before the shuffle and spill after it.
MINUTE_SUMMARY_SQL = """
WITH tallies AS (
  SELECT unix_seconds(ts_event) DIV 60 AS minute_no, type_name, humidity,
         count(*) AS readings, sum(temperature) AS temperature_sum
  FROM enriched
  WHERE type_name IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *,
         sum(readings) OVER (PARTITION BY minute_no, type_name ORDER BY humidity) AS at_or_below,
         sum(readings) OVER (PARTITION BY minute_no, type_name) AS total
  FROM tallies
)
SELECT timestamp_seconds(minute_no * 60) AS window_start,
       lpad(string(minute_no DIV 60 % 24), 2, '0') || ':' || lpad(string(minute_no % 60), 2, '0')
         AS window_time,
       type_name,
       sum(temperature_sum) / sum(readings) AS avg_temperature,
       min(humidity) FILTER (WHERE 2 * at_or_below >= total) / 2
         + min(humidity) FILTER (WHERE 2 * at_or_below > total) / 2 AS median_humidity
FROM ranked
GROUP BY minute_no, type_name
"""

# When streaming, grouping by `window` lets the watermark finalize each minute and evict its state.
MINUTE_EXTREMES_SQL = """
SELECT window.start AS window_start, type_name, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM enriched
WHERE type_name IS NOT NULL
GROUP BY window(ts_event, '1 minute'), type_name
"""

# SQL version of the main job. Its state holds a count per distinct humidity in each open group.
CLOSED_MINUTES_SQL = """
SELECT lpad(string(unix_seconds(window.start) DIV 3600 % 24), 2, '0') || ':'
         || lpad(string(unix_seconds(window.start) DIV 60 % 60), 2, '0') AS window_time,
       type_name, avg(temperature) AS avg_temperature, median(humidity) AS median_humidity
FROM enriched
WHERE type_name IS NOT NULL
GROUP BY window(ts_event, '1 minute'), type_name
"""


def register_views(readings: DataFrame, device_types: DataFrame) -> None:
    """Register the `iot`, `device_types` and `enriched` temp views for batch or streaming input.

    `iot` has the four reading fields and the `ts_event` timestamp. `enriched` has `ts_event`, the
    measures and `type_name`, which is null for types missing from the dimension table. An existing
    `ts_event` column in `readings` is preserved, along with any watermark on it.
    """
    register_dimension(device_types)
    register_enriched_views(with_type_name(readings, device_types))


def register_dimension(device_types: DataFrame) -> None:
    """Register the `device_types` temp view."""
    device_types.select("id", "type_name").createOrReplaceTempView("device_types")


def register_enriched_views(readings: DataFrame, *extra_columns: str) -> None:
    """Register the `iot` and `enriched` temp views over readings that already have `type_name`."""
    if "ts_event" not in readings.columns:
        readings = readings.withColumn("ts_event", timestamp_millis("event_time"))
    views = {
        "iot": [*READING_FIELDS, "ts_event"],
        "enriched": ["ts_event", "type_name", *MEASURES],
    }
    for view, columns in views.items():
        readings.select(*columns, *extra_columns).createOrReplaceTempView(view)


def query_views(readings: DataFrame, device_types: DataFrame, query: str) -> DataFrame:
    """Register the temp views and run the SQL `query` against them."""
    register_views(readings, device_types)
    return readings.sparkSession.sql(query)
