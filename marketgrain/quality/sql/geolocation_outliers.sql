SELECT
    geolocation_zip_code_prefix,
    count(*) AS located_observations,
    count(*) FILTER (km > 100) AS outliers,
    floor(max(km))::BIGINT AS farthest_km
FROM (
    SELECT
        geolocation_zip_code_prefix,
        sin(radians(latitude)) * sin(radians(geolocation_lat))
            + cos(radians(latitude)) * cos(radians(geolocation_lat)) * cos(radians(longitude - geolocation_lng))
            AS cosine,
        6371 * acos(greatest(least(cosine, 1), -1)) AS km
    FROM geolocation
    JOIN prefix_points ON prefix = geolocation_zip_code_prefix
    WHERE isfinite(geolocation_lat + geolocation_lng)
)
GROUP BY 1
HAVING outliers > 0
