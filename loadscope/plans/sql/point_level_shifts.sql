WITH k AS (
  SELECT point_id, datetime_hourly, max({'at': loaded_at, 'energy': energy}) AS last
  FROM readings WHERE datetime_hourly IS NOT NULL AND energy IS NOT NULL AND NOT isnan(energy) GROUP BY ALL
), d AS (SELECT point_id, CAST(datetime_hourly AS DATE) AS day, avg(last.energy) AS energy FROM k GROUP BY ALL),
c AS (
  SELECT d.point_id, d.day,
         avg(o.energy) FILTER (WHERE o.day < d.day) AS mean_before,
         avg(o.energy) FILTER (WHERE o.day >= d.day) AS mean_after
  FROM d JOIN d o ON o.point_id = d.point_id AND o.day BETWEEN d.day - 7 AND d.day + 6
  GROUP BY ALL HAVING count(*) = 14
), s AS (SELECT *, abs(mean_after - mean_before) AS step FROM c)
SELECT point_id, day AS shift_day, mean_before, mean_after FROM s
WHERE step > 0 AND step >= 0.1 * greatest(abs(mean_before), abs(mean_after))
  AND NOT EXISTS (SELECT 1 FROM s o WHERE o.point_id = s.point_id AND o.day BETWEEN s.day - 6 AND s.day + 6
                  AND (o.step > s.step OR o.step = s.step AND o.day < s.day))
