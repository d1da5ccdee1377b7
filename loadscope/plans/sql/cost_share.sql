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
t AS (
  SELECT coalesce(sum(CASE WHEN location = 'VT' THEN total_lmp END), 0.0) AS t_vt,
         coalesce(sum(CASE WHEN location = 'NEMA' THEN total_lmp END), 0.0) AS t_nema
  FROM rr
)
SELECT rr.*,
       CASE WHEN rr.location = 'VT' THEN (CASE WHEN t_vt = 0 THEN NULL ELSE total_lmp / t_vt END)
            ELSE (CASE WHEN t_nema = 0 THEN NULL ELSE total_lmp / t_nema END) END AS energy_cost_pct
FROM rr, t
