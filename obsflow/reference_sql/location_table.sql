-- Locations that can be polled.
SELECT location_id, city, latitude, longitude FROM locations
WHERE city IS NOT NULL AND trim(city) <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
