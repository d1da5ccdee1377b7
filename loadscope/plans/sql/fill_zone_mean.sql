WITH r AS (
  SELECT point_id, location, day, datetime_hourly, hour,
         CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
         CASE WHEN isnan(energy_normalized) THEN NULL ELSE energy_normalized END AS energy_normalized,
         CASE WHEN isnan(t_f) THEN NULL ELSE t_f END AS t_f,
         CASE WHEN isnan(lmp) THEN NULL ELSE lmp END AS lmp,
         CASE WHEN isnan(total_lmp) THEN NULL ELSE total_lmp END AS total_lmp,
         loaded_at
  FROM readings
),
m AS (
  SELECT location, avg(hour) AS m_hour, avg(energy) AS m_energy, avg(energy_normalized) AS m_en,
         avg(t_f) AS m_t, avg(lmp) AS m_lmp, avg(total_lmp) AS m_total
  FROM r WHERE location IS NOT NULL GROUP BY location
)
SELECT r.point_id, r.location, r.day, r.datetime_hourly,
       coalesce(CAST(r.hour AS DOUBLE), m_hour) AS hour, coalesce(r.energy, m_energy) AS energy,
       coalesce(r.energy_normalized, m_en) AS energy_normalized, coalesce(r.t_f, m_t) AS t_f,
       coalesce(r.lmp, m_lmp) AS lmp, coalesce(r.total_lmp, m_total) AS total_lmp, r.loaded_at
FROM r LEFT JOIN m ON r.location = m.location
