-- Typed readings from inbound broker messages whose payload is a JSON object.
WITH m AS (
  SELECT DISTINCT ON (station_id, seq) station_id, ts, seq, payload,
         regexp_extract(topic, '[^/]*$') AS kind
  FROM sensor_messages
), inbound AS (
  SELECT * FROM m
  WHERE kind IN ('water_level', 'rainfall', 'critical_status')
    AND payload IS NOT NULL AND json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
), raw AS (
  SELECT *,
    CASE kind WHEN 'water_level' THEN 'water' WHEN 'rainfall' THEN 'rain' ELSE 'critical' END AS sensor,
    CASE kind WHEN 'water_level' THEN json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.level_category')
              WHEN 'rainfall' THEN json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.intensity_category')
              ELSE json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.status') END AS raw_category
  FROM inbound
)
SELECT station_id, ts, seq, sensor,
  CASE
    WHEN sensor = 'critical' THEN CASE upper(raw_category) WHEN 'ACTIVE' THEN 'active'
                                      WHEN 'CLEARED' THEN 'cleared' ELSE 'unknown' END
    WHEN raw_category IS NULL OR raw_category = 'N/A' THEN NULL
    WHEN sensor = 'water' THEN CASE raw_category WHEN 'Baixo' THEN 'low' WHEN 'Medio' THEN 'medium'
                                    WHEN 'Alto' THEN 'high' ELSE 'unknown' END
    ELSE CASE raw_category WHEN 'Nenhuma' THEN 'none' WHEN 'Leve' THEN 'light'
              WHEN 'Moderada' THEN 'moderate' WHEN 'Pesada' THEN 'heavy' ELSE 'unknown' END
  END AS category,
  raw_category,
  CASE WHEN sensor = 'critical' AND json_type(CASE WHEN json_valid(payload) THEN payload END, '$.distance_cm') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.distance_cm') AS DOUBLE) END AS distance_cm,
  json_keys(CASE WHEN json_valid(payload) THEN payload END) = [] AS is_empty,
  payload
FROM raw
