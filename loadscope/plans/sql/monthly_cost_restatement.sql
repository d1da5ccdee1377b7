WITH present AS (
    SELECT location, point_id, datetime_hourly, loaded_at, max(total_lmp) AS cost
    FROM readings
    WHERE location IS NOT NULL AND datetime_hourly IS NOT NULL AND total_lmp IS NOT NULL AND NOT isnan(total_lmp)
    GROUP BY ALL
), hours AS (
    SELECT location, point_id, datetime_hourly, arg_min(cost, loaded_at) AS first, arg_max(cost, loaded_at) AS last
    FROM present GROUP BY ALL
)
SELECT location, CAST(date_trunc('month', datetime_hourly) AS DATE) AS month, count(*) AS n_hours,
       count(*) FILTER (first <> last) AS n_changed, sum(first) AS first_cost, sum(last) AS last_cost
FROM hours GROUP BY ALL
