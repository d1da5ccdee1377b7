SELECT CAST(d AS DATE) AS day, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS ordinal,
       CASE WHEN day(d) = 1 THEN strftime(d, '%Y-%m-%d') END AS month_label
FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY) t(d)
