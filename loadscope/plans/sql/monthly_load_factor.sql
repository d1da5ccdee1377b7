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
  SELECT location, datetime_hourly, sum(CASE WHEN isnan(energy) THEN NULL ELSE energy END) AS total_energy
  FROM cur WHERE location IS NOT NULL GROUP BY location, datetime_hourly
),
m AS (
  SELECT location, CAST(date_trunc('month', datetime_hourly) AS DATE) AS month,
         count(*) AS n_hours, avg(total_energy) AS mean_load, max(total_energy) AS peak_load
  FROM h WHERE total_energy IS NOT NULL GROUP BY 1, 2
)
SELECT location, month, n_hours, mean_load, peak_load,
       CASE WHEN peak_load = 0 THEN NULL ELSE mean_load / peak_load END AS load_factor
FROM m
