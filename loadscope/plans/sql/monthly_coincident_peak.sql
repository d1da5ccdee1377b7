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
s AS (
  SELECT datetime_hourly, sum(total_energy) AS system_load
  FROM h WHERE total_energy IS NOT NULL GROUP BY datetime_hourly
),
p AS (
  SELECT CAST(date_trunc('month', datetime_hourly) AS DATE) AS month, datetime_hourly AS peak_hour, system_load
  FROM s
  QUALIFY row_number() OVER (
    PARTITION BY date_trunc('month', datetime_hourly) ORDER BY system_load DESC, datetime_hourly ASC
  ) = 1
)
SELECT p.month, p.peak_hour, p.system_load, h.location, h.total_energy AS zone_load,
       CASE WHEN p.system_load = 0 THEN NULL ELSE h.total_energy / p.system_load END AS share_of_peak
FROM p JOIN h ON h.datetime_hourly = p.peak_hour AND h.total_energy IS NOT NULL
