-- Water and rain readings on a 0-3 severity scale.
WITH r AS (
  SELECT DISTINCT ON (station_id, seq) station_id, ts, seq, topic, payload,
         regexp_extract(topic, '[^/]*$') AS kind
  FROM sensor_messages
), ok AS (
  SELECT *, CASE kind WHEN 'water_level' THEN json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.level_category')
                      ELSE json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.intensity_category') END AS raw
  FROM r
  WHERE kind IN ('water_level', 'rainfall')
    AND payload IS NOT NULL AND json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
)
SELECT station_id, seq, ts, CASE kind WHEN 'water_level' THEN 'water' ELSE 'rain' END AS sensor,
  CAST(CASE
    WHEN kind = 'water_level' THEN CASE raw WHEN 'Baixo' THEN 1 WHEN 'Medio' THEN 2 WHEN 'Alto' THEN 3 ELSE 0 END
    ELSE CASE raw WHEN 'Nenhuma' THEN 1 WHEN 'Leve' THEN 1 WHEN 'Moderada' THEN 2 WHEN 'Pesada' THEN 3 ELSE 0 END
  END AS INTEGER) AS severity
FROM ok
