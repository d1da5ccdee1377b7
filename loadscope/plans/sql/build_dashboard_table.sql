WITH points AS (
    SELECT z.zone, r.point_id, r.datetime_hourly,
           arg_max(energy, (loaded_at, energy)) FILTER (energy IS NOT NULL AND NOT isnan(energy)) AS energy,
           arg_max(energy_normalized, (loaded_at, energy_normalized)) FILTER (energy_normalized IS NOT NULL AND NOT isnan(energy_normalized)) AS energy_normalized,
           arg_max(t_f, (loaded_at, t_f)) FILTER (t_f IS NOT NULL AND NOT isnan(t_f)) AS t_f,
           arg_max(lmp, (loaded_at, lmp)) FILTER (lmp IS NOT NULL AND NOT isnan(lmp)) AS lmp,
           arg_max(total_lmp, (loaded_at, total_lmp)) FILTER (total_lmp IS NOT NULL AND NOT isnan(total_lmp)) AS total_lmp
    FROM readings r JOIN load_zones z ON translate(trim(r.location), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
             = translate(trim(z.zone), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    WHERE r.datetime_hourly IS NOT NULL
    GROUP BY ALL
)
SELECT CAST(datetime_hourly AS DATE) AS day, datetime_hourly, CAST(hour(datetime_hourly) AS INTEGER) AS hour, zone AS location,
       sum(energy) AS energy, avg(energy_normalized) AS energy_normalized, avg(t_f) AS t_f, avg(lmp) AS lmp, sum(total_lmp) AS total_lmp
FROM points GROUP BY zone, datetime_hourly
