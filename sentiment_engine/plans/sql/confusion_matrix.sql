-- Counts per model of every (label, prediction) pair of the model's classes.
WITH s AS (
    SELECT model, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
    FROM prediction_log WHERE label IS NOT NULL AND score IS NOT NULL
), classes AS (
    SELECT DISTINCT model, label AS c FROM s
    UNION
    SELECT DISTINCT model, prediction FROM s
)
SELECT a.model, a.c AS label, b.c AS prediction,
       (SELECT count(*) FROM s WHERE s.model = a.model AND s.label = a.c AND s.prediction = b.c) AS rows
FROM classes a JOIN classes b ON a.model = b.model
