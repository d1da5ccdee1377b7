WITH rr AS (
  SELECT location, day, hour, CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy
  FROM readings
  WHERE day BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
)
SELECT location, CAST(isodow(day) - 1 AS INTEGER) AS weekday, hour, count(*) AS n_rows, avg(energy) AS mean_energy
FROM rr WHERE location IS NOT NULL AND hour IS NOT NULL
GROUP BY ALL
