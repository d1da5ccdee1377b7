WITH r AS (
  SELECT point_id, location, day, datetime_hourly, hour,
         CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
         CASE WHEN isnan(energy_normalized) THEN NULL ELSE energy_normalized END AS energy_normalized,
         CASE WHEN isnan(t_f) THEN NULL ELSE t_f END AS t_f,
         CASE WHEN isnan(lmp) THEN NULL ELSE lmp END AS lmp,
         CASE WHEN isnan(total_lmp) THEN NULL ELSE total_lmp END AS total_lmp,
         loaded_at
  FROM readings
),
x AS (
  SELECT location, CAST(date_trunc('month', day) AS DATE) AS month, datetime_hourly, energy
  FROM r WHERE location IS NOT NULL AND day IS NOT NULL AND datetime_hourly IS NOT NULL AND energy IS NOT NULL
),
p AS (SELECT location, month, max(energy) AS peak_energy FROM x GROUP BY location, month)
SELECT p.location, p.month, p.peak_energy, min(x.datetime_hourly) AS first_peak_at, count(*) AS n_peak_rows
FROM p JOIN x ON x.location = p.location AND x.month = p.month AND x.energy = p.peak_energy
GROUP BY p.location, p.month, p.peak_energy
