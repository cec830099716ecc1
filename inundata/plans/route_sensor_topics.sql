-- Distinct messages per station and topic kind.
WITH m AS (
  SELECT DISTINCT ON (station_id, seq) station_id, seq, regexp_extract(topic, '[^/]*$') AS kind
  FROM sensor_messages
)
SELECT station_id, kind, kind IN ('water_level', 'rainfall', 'critical_status') AS inbound,
       CAST(count(*) AS BIGINT) AS n
FROM m GROUP BY station_id, kind
