WITH v AS (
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
SELECT v.request_id, v.valid, ok.start_day, ok.end_day,
       CASE WHEN v.zones IS NULL THEN ['NEMA', 'VT']
            ELSE list_sort(list_distinct(list_filter(v.zones, lambda z: z IS NOT NULL))) END AS zones
FROM v LEFT JOIN ok USING (request_id)
