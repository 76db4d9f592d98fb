SELECT prefix AS geolocation_zip_code_prefix, latitude, longitude FROM prefix_points
