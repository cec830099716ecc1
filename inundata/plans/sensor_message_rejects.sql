-- Inbound messages whose payload is not a JSON object, with the reason.
WITH m AS (
  SELECT DISTINCT ON (station_id, seq) station_id, ts, seq, payload,
         regexp_extract(topic, '[^/]*$') AS kind
  FROM sensor_messages
)
SELECT station_id, seq, ts, kind,
  CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'not_json' ELSE 'not_object' END AS reason,
  payload
FROM m
WHERE kind IN ('water_level', 'rainfall', 'critical_status')
  AND (payload IS NULL OR NOT json_valid(payload) OR json_type(CASE WHEN json_valid(payload) THEN payload END) <> 'OBJECT')
