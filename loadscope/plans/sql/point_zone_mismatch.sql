SELECT r.point_id, r.location AS reading_location, p.location AS point_location, r.datetime_hourly, r.loaded_at
FROM readings r LEFT JOIN metering_points p ON r.point_id = p.point_id
WHERE p.point_id IS NULL OR r.location IS DISTINCT FROM p.location
