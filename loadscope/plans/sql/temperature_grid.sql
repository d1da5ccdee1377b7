WITH r AS (
  SELECT point_id, location, day, datetime_hourly, hour,
         CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
         CASE WHEN isnan(energy_normalized) THEN NULL ELSE energy_normalized END AS energy_normalized,
         CASE WHEN isnan(t_f) THEN NULL ELSE t_f END AS t_f,
         CASE WHEN isnan(lmp) THEN NULL ELSE lmp END AS lmp,
         CASE WHEN isnan(total_lmp) THEN NULL ELSE total_lmp END AS total_lmp,
         loaded_at
  FROM readings
), rr AS (SELECT * FROM r WHERE day BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'), ext AS (SELECT min(t_f) AS t_min, max(t_f) AS t_max FROM rr),
grid AS (
  SELECT t_min + i AS t_f
  FROM ext, range(0, CAST(ceil(t_max - t_min) AS BIGINT) + 1) g(i)
  WHERE t_max > t_min AND t_min + i < t_max
)
SELECT t_f FROM grid
