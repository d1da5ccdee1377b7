WITH r AS (
  SELECT point_id, location, day, datetime_hourly, hour,
         CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
         CASE WHEN isnan(energy_normalized) THEN NULL ELSE energy_normalized END AS energy_normalized,
         CASE WHEN isnan(t_f) THEN NULL ELSE t_f END AS t_f,
         CASE WHEN isnan(lmp) THEN NULL ELSE lmp END AS lmp,
         CASE WHEN isnan(total_lmp) THEN NULL ELSE total_lmp END AS total_lmp,
         loaded_at
  FROM readings
), rr AS (SELECT * FROM r WHERE day BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'),
z AS (
  SELECT location, energy, max(energy) OVER (PARTITION BY location) AS peak
  FROM rr WHERE location IN ('VT', 'NEMA') AND energy IS NOT NULL
),
th AS (SELECT * FROM (VALUES (0.5), (0.75), (0.9)) t(threshold))
SELECT location, CAST(threshold AS DOUBLE) AS threshold,
       CASE WHEN max(peak) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE energy / peak >= threshold) / count(*) END AS share_of_time
FROM z, th GROUP BY location, threshold
