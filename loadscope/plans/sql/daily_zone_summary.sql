WITH r AS (
  SELECT point_id, location, day, datetime_hourly, hour,
         CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
         CASE WHEN isnan(energy_normalized) THEN NULL ELSE energy_normalized END AS energy_normalized,
         CASE WHEN isnan(t_f) THEN NULL ELSE t_f END AS t_f,
         CASE WHEN isnan(lmp) THEN NULL ELSE lmp END AS lmp,
         CASE WHEN isnan(total_lmp) THEN NULL ELSE total_lmp END AS total_lmp,
         loaded_at
  FROM readings
)
SELECT location, day, count(*) AS n_rows, coalesce(sum(energy), 0.0) AS total_energy, avg(t_f) AS mean_t_f,
       avg(lmp) AS mean_lmp, coalesce(sum(total_lmp), 0.0) AS total_cost
FROM r WHERE location IS NOT NULL AND day IS NOT NULL GROUP BY location, day
