-- Stored analyses by rain category and high risk.
SELECT rain, CAST(list_position(['none', 'light', 'moderate', 'heavy'], rain) AS INTEGER) AS rain_rank,
       coalesce(contains(status, 'high_risk'), false) AS high_risk, CAST(count(*) AS BIGINT) AS n
FROM risk_assessments
WHERE rain IN ('none', 'light', 'moderate', 'heavy')
GROUP BY 1, 2, 3
