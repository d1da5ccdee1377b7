WITH hours AS (
    SELECT point_id, date_trunc('hour', datetime_hourly) AS h,
           bool_or(energy IS NOT NULL AND NOT isnan(energy)) AS covered
    FROM readings WHERE datetime_hourly IS NOT NULL GROUP BY ALL
), span AS (
    SELECT point_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM hours GROUP BY point_id
), every_hour AS (
    SELECT s.point_id, s.h, coalesce(x.covered, false) AS covered, x.h IS NOT NULL AS delivered
    FROM span s LEFT JOIN hours x ON s.point_id = x.point_id AND s.h = x.h
), runs AS (
    SELECT *, count(*) FILTER (covered) OVER (PARTITION BY point_id ORDER BY h) AS run FROM every_hour
)
SELECT point_id, CAST(min(h) AS TIMESTAMP) AS gap_start, CAST(max(h) AS TIMESTAMP) AS gap_end, count(*) AS n_hours,
       count(*) FILTER (delivered) AS n_delivered
FROM runs WHERE NOT covered GROUP BY point_id, run
