-- The distance from (lat, lon) to (latitude, longitude) of the enclosing query; null for placeholders.
CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 AND abs(latitude) <= 90 AND abs(longitude) <= 180 THEN
    2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(latitude - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)
    )))
END
