WITH k AS (
  SELECT point_id, datetime_hourly,
         max({'at': loaded_at, 'energy': energy}) FILTER (WHERE energy IS NOT NULL AND NOT isnan(energy)) AS last
  FROM readings WHERE datetime_hourly IS NOT NULL GROUP BY ALL
), h AS (SELECT point_id, datetime_hourly, last.energy AS energy FROM k),
n AS (
  SELECT h.*,
         (SELECT max({'at': p.datetime_hourly, 'energy': p.energy}) FROM h p
          WHERE p.point_id = h.point_id AND p.datetime_hourly < h.datetime_hourly AND p.energy IS NOT NULL) AS a,
         (SELECT min({'at': p.datetime_hourly, 'energy': p.energy}) FROM h p
          WHERE p.point_id = h.point_id AND p.datetime_hourly > h.datetime_hourly AND p.energy IS NOT NULL) AS b
  FROM h WHERE h.energy IS NULL
)
SELECT point_id, datetime_hourly, energy, false AS filled FROM h WHERE energy IS NOT NULL
UNION ALL
SELECT point_id, datetime_hourly,
       a.energy + (b.energy - a.energy) * epoch(datetime_hourly - a.at) / epoch(b.at - a.at),
       a IS NOT NULL AND b IS NOT NULL
FROM n
