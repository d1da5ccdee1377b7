WITH r AS (
  SELECT point_id, location, day, datetime_hourly, hour,
         CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
         CASE WHEN isnan(energy_normalized) THEN NULL ELSE energy_normalized END AS energy_normalized,
         CASE WHEN isnan(t_f) THEN NULL ELSE t_f END AS t_f,
         CASE WHEN isnan(lmp) THEN NULL ELSE lmp END AS lmp,
         CASE WHEN isnan(total_lmp) THEN NULL ELSE total_lmp END AS total_lmp,
         loaded_at
  FROM readings
), rr AS (SELECT * FROM r WHERE day BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'), curve AS (
  SELECT location,
         row_number() OVER (PARTITION BY location ORDER BY energy DESC) - 1 AS position,
         count(*) OVER (PARTITION BY location) AS n,
         energy,
         max(energy) OVER (PARTITION BY location) AS peak
  FROM rr
  WHERE location IN ('VT', 'NEMA') AND energy IS NOT NULL
),
ldc AS (
  SELECT location, position,
         CASE WHEN n = 1 THEN 0.0 ELSE position / (n - 1) END AS ldc_index,
         energy,
         CASE WHEN peak = 0 THEN NULL ELSE energy / peak END AS pct_of_peak
  FROM curve
), aligned AS (
  SELECT v.position, v.ldc_index, v.pct_of_peak AS VT, n.pct_of_peak AS NEMA
  FROM ldc v JOIN ldc n ON v.position = n.position
  WHERE v.location = 'VT' AND n.location = 'NEMA'
)
SELECT position, ldc_index, VT, NEMA FROM aligned
