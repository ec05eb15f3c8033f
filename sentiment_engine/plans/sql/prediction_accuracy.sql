-- Share of correct predictions per model over labelled, scored rows.
WITH s AS (
    SELECT model, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
    FROM prediction_log WHERE label IS NOT NULL AND score IS NOT NULL
)
SELECT model, count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS correct,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM s GROUP BY model
