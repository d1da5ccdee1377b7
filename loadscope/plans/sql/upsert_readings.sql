WITH cur AS (
  SELECT * FROM readings WHERE datetime_hourly IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY point_id, datetime_hourly
    ORDER BY loaded_at DESC, location DESC NULLS LAST, day DESC NULLS LAST, hour DESC NULLS LAST,
             energy DESC NULLS LAST, energy_normalized DESC NULLS LAST, t_f DESC NULLS LAST,
             lmp DESC NULLS LAST, total_lmp DESC NULLS LAST
  ) = 1
)
SELECT * FROM cur
