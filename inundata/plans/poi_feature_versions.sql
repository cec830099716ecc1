-- Every version of each POI's terrain features, from its starting row through all update batches.
WITH versions AS (
  SELECT name, CAST(NULL AS BIGINT) AS batch_id, r.lon, r.lat, r.slope, r.curvature, CAST(NULL AS TIMESTAMPTZ) AS valid_from
  FROM (SELECT name, arg_max(struct_pack(lon := lon, lat := lat, slope := slope, curvature := curvature), poi_id) AS r
        FROM poi_sites GROUP BY name)
  UNION ALL
  SELECT name, batch_id, r.lon, r.lat, r.slope, r.curvature, r.batch_ts
  FROM (SELECT name, batch_id, arg_max(struct_pack(lon := lon, lat := lat, slope := slope, curvature := curvature, batch_ts := batch_ts), update_seq) AS r
        FROM poi_feature_updates GROUP BY name, batch_id)
)
SELECT *, lead(valid_from) OVER (PARTITION BY name ORDER BY valid_from NULLS FIRST, batch_id NULLS FIRST) AS valid_to FROM versions
