-- Precision, recall, F1 and support per model and class; 0 on zero denominators.
WITH s AS (
    SELECT model, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
    FROM prediction_log WHERE label IS NOT NULL AND score IS NOT NULL
), classes AS (
    SELECT DISTINCT model, label AS c FROM s
    UNION
    SELECT DISTINCT model, prediction FROM s
), counts AS (
    SELECT c.model, c.c AS class,
           count(*) FILTER (WHERE s.label = c.c AND s.prediction = c.c) AS hits,
           count(*) FILTER (WHERE s.prediction = c.c) AS predicted,
           count(*) FILTER (WHERE s.label = c.c) AS support
    FROM classes c JOIN s ON s.model = c.model
    GROUP BY c.model, c.c
), ratios AS (
    SELECT model, class, support,
           CASE WHEN predicted = 0 THEN 0.0 ELSE hits / predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE hits / support END AS recall
    FROM counts
)
SELECT model, class, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       support
FROM ratios
