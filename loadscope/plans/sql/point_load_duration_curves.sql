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
c AS (
  SELECT point_id,
         row_number() OVER (PARTITION BY point_id ORDER BY energy DESC) - 1 AS position,
         count(*) OVER (PARTITION BY point_id) AS n,
         energy, max(energy) OVER (PARTITION BY point_id) AS peak
  FROM r WHERE energy IS NOT NULL
)
SELECT point_id, position, CASE WHEN n = 1 THEN 0.0 ELSE position / (n - 1) END AS ldc_index, energy,
       CASE WHEN peak = 0 THEN NULL ELSE energy / peak END AS pct_of_peak
FROM c
