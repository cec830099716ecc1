-- Usable values per feature and points kept and dropped.
WITH p AS (SELECT DISTINCT ON (point_id) * FROM labelled_points),
ok AS (
  SELECT *, (elevation IS NOT NULL AND NOT isnan(elevation)) AS e,
            (distance_to_river IS NOT NULL AND NOT isnan(distance_to_river)) AS d,
            (slope IS NOT NULL AND NOT isnan(slope)) AS s,
            (curvature IS NOT NULL AND NOT isnan(curvature)) AS c,
            (lon IS NOT NULL AND NOT isnan(lon)) AS x,
            (lat IS NOT NULL AND NOT isnan(lat)) AS y
  FROM p)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM labelled_points) AS rows,
  CAST(count(*) AS BIGINT) AS points,
  CAST(count(*) FILTER (WHERE e) AS BIGINT) AS elevation,
  CAST(count(*) FILTER (WHERE d) AS BIGINT) AS distance_to_river,
  CAST(count(*) FILTER (WHERE s) AS BIGINT) AS slope,
  CAST(count(*) FILTER (WHERE c) AS BIGINT) AS curvature,
  CAST(count(*) FILTER (WHERE x) AS BIGINT) AS lon,
  CAST(count(*) FILTER (WHERE y) AS BIGINT) AS lat,
  CAST(count(*) FILTER (WHERE e AND d AND s AND c AND x AND y AND is_flooded IS NOT NULL) AS BIGINT) AS kept,
  CAST(count(*) - count(*) FILTER (WHERE e AND d AND s AND c AND x AND y AND is_flooded IS NOT NULL) AS BIGINT) AS dropped,
  CAST(count(*) FILTER (WHERE e AND d AND s AND c AND x AND y AND is_flooded = 1) AS BIGINT) AS positives
FROM ok
