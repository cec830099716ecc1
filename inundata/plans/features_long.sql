-- Elevation and river distance of each point in long form.
WITH p AS (SELECT DISTINCT ON (point_id) * FROM labelled_points)
SELECT point_id, is_flooded, 'elevation' AS feature, elevation AS value FROM p
WHERE elevation IS NOT NULL AND NOT isnan(elevation)
UNION ALL
SELECT point_id, is_flooded, 'distance_to_river', distance_to_river FROM p
WHERE distance_to_river IS NOT NULL AND NOT isnan(distance_to_river)
