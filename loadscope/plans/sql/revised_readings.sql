WITH e AS (
  SELECT point_id, datetime_hourly, loaded_at, CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy
  FROM readings WHERE datetime_hourly IS NOT NULL
),
k AS (
  SELECT DISTINCT point_id, datetime_hourly,
         count(*) OVER w AS deliveries,
         min(loaded_at) OVER w AS first_loaded_at,
         max(loaded_at) OVER w AS last_loaded_at,
         first_value(energy) OVER (w ORDER BY loaded_at ASC, energy ASC NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_energy,
         first_value(energy) OVER (w ORDER BY loaded_at DESC, energy DESC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_energy
  FROM e
  WINDOW w AS (PARTITION BY point_id, datetime_hourly)
),
d AS (
  SELECT point_id, datetime_hourly, count(*) AS versions
  FROM (SELECT DISTINCT * FROM readings WHERE datetime_hourly IS NOT NULL) x
  GROUP BY point_id, datetime_hourly
)
SELECT k.point_id, k.datetime_hourly, CAST(k.deliveries AS BIGINT) AS deliveries, d.versions,
       k.first_loaded_at, k.last_loaded_at, k.first_energy, k.last_energy
FROM k JOIN d USING (point_id, datetime_hourly)
WHERE k.deliveries >= 2
