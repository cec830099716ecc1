-- Mean probability and alerts per POI name and position.
SELECT name, lon, lat, CAST(count(*) AS BIGINT) AS n, avg(probability) AS mean_probability,
       CAST(count(*) FILTER (WHERE contains(status, 'high_risk')) AS BIGINT) AS alerts
FROM risk_assessments GROUP BY name, lon, lat
