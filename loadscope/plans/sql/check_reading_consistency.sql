WITH f AS (
  SELECT point_id, location, day, datetime_hourly, hour, loaded_at,
         coalesce(day = CAST(datetime_hourly AS DATE), false) AS day_ok,
         coalesce(hour = hour(datetime_hourly), false) AS hour_ok,
         location IN (SELECT zone FROM load_zones) IS TRUE AS zone_ok
  FROM readings
)
SELECT * FROM f WHERE NOT (day_ok AND hour_ok AND zone_ok)
