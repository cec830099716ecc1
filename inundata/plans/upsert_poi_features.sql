-- POI features after applying every update batch by name.
WITH w AS (
  SELECT name, arg_max(struct_pack(lon := lon, lat := lat, slope := slope, curvature := curvature,
                                   batch_ts := batch_ts, batch_id := batch_id),
                       struct_pack(a := batch_ts, b := batch_id, c := update_seq)) AS r
  FROM poi_feature_updates GROUP BY name
)
SELECT name, lon, lat, slope, curvature, updated_at, CAST(NULL AS BIGINT) AS batch_id
FROM poi_sites WHERE name NOT IN (SELECT name FROM w)
UNION ALL
SELECT name, r.lon, r.lat, r.slope, r.curvature, r.batch_ts, r.batch_id FROM w
