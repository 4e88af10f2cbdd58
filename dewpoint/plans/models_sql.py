"""DuckDB reference queries for the plans in `models` that have a uniquely determined result."""

from dewpoint.plans.shared_sql import IS_MEASURABLE, readings

_HAS_VARIANCE = "min({0}) < max({0})".format

HUMIDITY_REGRESSION = f"""
WITH {readings(IS_MEASURABLE)}
SELECT type_name, count(*) AS readings,
       if({_HAS_VARIANCE("temperature")}, regr_slope(humidity, temperature), NULL) AS slope,
       if({_HAS_VARIANCE("temperature")}, regr_intercept(humidity, temperature), NULL) AS intercept,
       if({_HAS_VARIANCE("temperature")} AND {_HAS_VARIANCE("humidity")},
          corr(humidity, temperature) ** 2, NULL) AS r_squared
FROM named GROUP BY type_name
"""

UNLISTED_TYPE_SUGGESTIONS = f"""
WITH {readings(IS_MEASURABLE)},
models AS (
  SELECT type_name, avg(temperature) AS mean_t, var_pop(temperature) AS var_t,
         avg(humidity) AS mean_h, var_pop(humidity) AS var_h
  FROM named GROUP BY type_name
  HAVING count(*) >= 20 AND {_HAS_VARIANCE("temperature")} AND {_HAS_VARIANCE("humidity")}
), scores AS (
  SELECT type_id, count(*) AS readings, type_name AS suggested_name,
         avg(ln(2 * pi() * var_t) + (temperature - mean_t) ** 2 / var_t
             + ln(2 * pi() * var_h) + (humidity - mean_h) ** 2 / var_h) / -2 AS score
  FROM used ANTI JOIN device_types ON type_id = id LEFT JOIN models ON true
  GROUP BY ALL HAVING count(*) >= 20
)
SELECT * FROM scores
QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY score DESC, suggested_name) = 1
"""
