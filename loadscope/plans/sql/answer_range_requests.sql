WITH r AS (
  SELECT point_id, location, day, datetime_hourly, hour,
         CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
         CASE WHEN isnan(energy_normalized) THEN NULL ELSE energy_normalized END AS energy_normalized,
         CASE WHEN isnan(t_f) THEN NULL ELSE t_f END AS t_f,
         CASE WHEN isnan(lmp) THEN NULL ELSE lmp END AS lmp,
         CASE WHEN isnan(total_lmp) THEN NULL ELSE total_lmp END AS total_lmp,
         loaded_at
  FROM readings
), v AS (
  SELECT request_id, origin, positions, zones,
         coalesce(origin IS NOT NULL AND positions IS NOT NULL AND len(positions) = 2
                  AND positions[1] IS NOT NULL AND positions[2] IS NOT NULL
                  AND positions[1] >= 0 AND positions[1] <= positions[2] AND positions[2] <= 364, false) AS valid
  FROM range_requests
),
ok AS (
  SELECT request_id, CAST(origin + positions[1] AS DATE) AS start_day, CAST(origin + positions[2] AS DATE) AS end_day,
         CASE WHEN zones IS NULL THEN ['NEMA', 'VT']
              ELSE list_sort(list_distinct(list_filter(zones, lambda z: z IS NOT NULL))) END AS zones
  FROM v WHERE valid
),
rz AS (SELECT request_id, start_day, end_day, unnest(zones) AS location FROM ok)
SELECT rz.request_id, rz.location, rz.start_day, rz.end_day, coalesce(sum(r.total_lmp), 0.0) AS total_cost
FROM rz LEFT JOIN r ON r.location = rz.location AND r.day BETWEEN rz.start_day AND rz.end_day
GROUP BY ALL
