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
p AS (
  SELECT location, point_id, coalesce(sum(total_lmp), 0.0) AS point_cost
  FROM rr WHERE location IS NOT NULL GROUP BY location, point_id
),
z AS (SELECT location, sum(point_cost) AS zone_cost FROM p GROUP BY location)
SELECT p.location, p.point_id, p.point_cost, z.zone_cost,
       CASE WHEN z.zone_cost = 0 THEN NULL ELSE p.point_cost / z.zone_cost END AS share
FROM p JOIN z USING (location)
