WITH cur AS (
  SELECT * FROM readings WHERE datetime_hourly IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY point_id, datetime_hourly
    ORDER BY loaded_at DESC, location DESC NULLS LAST, day DESC NULLS LAST, hour DESC NULLS LAST,
             energy DESC NULLS LAST, energy_normalized DESC NULLS LAST, t_f DESC NULLS LAST,
             lmp DESC NULLS LAST, total_lmp DESC NULLS LAST
  ) = 1
),
h AS (
  SELECT location, sum(CASE WHEN isnan(energy) THEN NULL ELSE energy END) AS total_energy
  FROM cur WHERE location IS NOT NULL GROUP BY location, datetime_hourly
),
c AS (
  SELECT location, row_number() OVER (PARTITION BY location ORDER BY total_energy DESC) - 1 AS position,
         count(*) OVER (PARTITION BY location) AS n, total_energy,
         max(total_energy) OVER (PARTITION BY location) AS peak
  FROM h WHERE total_energy IS NOT NULL
)
SELECT location, position, CASE WHEN n = 1 THEN 0.0 ELSE position / (n - 1) END AS ldc_index, total_energy,
       CASE WHEN peak = 0 THEN NULL ELSE total_energy / peak END AS pct_of_peak
FROM c
