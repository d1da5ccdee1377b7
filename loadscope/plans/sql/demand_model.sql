WITH r AS (
  SELECT point_id, location, day, datetime_hourly, hour,
         CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
         CASE WHEN isnan(energy_normalized) THEN NULL ELSE energy_normalized END AS energy_normalized,
         CASE WHEN isnan(t_f) THEN NULL ELSE t_f END AS t_f,
         CASE WHEN isnan(lmp) THEN NULL ELSE lmp END AS lmp,
         CASE WHEN isnan(total_lmp) THEN NULL ELSE total_lmp END AS total_lmp,
         loaded_at
  FROM readings
), rr AS (SELECT * FROM r WHERE day BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'), fit AS (
  SELECT location, count(*) AS n,
         CASE WHEN min(t_f) = max(t_f) THEN avg(energy_normalized)
              ELSE regr_intercept(energy_normalized, t_f) END AS intercept,
         CASE WHEN min(t_f) = max(t_f) THEN 0.0
              ELSE regr_slope(energy_normalized, t_f) END AS slope
  FROM rr
  WHERE location IN ('VT', 'NEMA') AND t_f IS NOT NULL AND energy_normalized IS NOT NULL
  GROUP BY location
)
SELECT location, intercept, slope, n FROM fit
