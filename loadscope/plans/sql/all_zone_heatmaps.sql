WITH r AS (
  SELECT point_id, location, day, datetime_hourly, hour,
         CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
         CASE WHEN isnan(energy_normalized) THEN NULL ELSE energy_normalized END AS energy_normalized,
         CASE WHEN isnan(t_f) THEN NULL ELSE t_f END AS t_f,
         CASE WHEN isnan(lmp) THEN NULL ELSE lmp END AS lmp,
         CASE WHEN isnan(total_lmp) THEN NULL ELSE total_lmp END AS total_lmp,
         loaded_at
  FROM readings
), rr AS (SELECT * FROM r WHERE day BETWEEN DATE '2021-01-01' AND DATE '2021-12-31')
SELECT location, hour, day, avg(t_f) AS mean_t_f, avg(lmp) AS mean_lmp FROM rr
WHERE location IS NOT NULL AND hour IS NOT NULL AND day IS NOT NULL AND (t_f IS NOT NULL OR lmp IS NOT NULL)
GROUP BY location, hour, day
