WITH models AS (
    SELECT location, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n,
           CASE WHEN min(t_f) = max(t_f) THEN 0 ELSE regr_slope(energy_normalized, t_f) END AS slope
    FROM readings
    WHERE location IS NOT NULL AND day IS NOT NULL AND t_f IS NOT NULL AND NOT isnan(t_f)
      AND energy_normalized IS NOT NULL AND NOT isnan(energy_normalized)
    GROUP BY ALL
)
SELECT m.location, m.month, m.n, m.slope, p.n AS previous_n, p.slope AS previous_slope
FROM models m LEFT JOIN models p ON p.location = m.location AND p.month = m.month - INTERVAL 1 YEAR
