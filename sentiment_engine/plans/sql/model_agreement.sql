-- Prediction pairs of the two models on examples each scored exactly once by both.
WITH scored AS (
    SELECT example_id, model, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
    FROM prediction_log
    WHERE score IS NOT NULL AND model IN ('tfidf_dense', 'sequence')
), per_example AS (
    SELECT example_id,
           count(*) FILTER (WHERE model = 'tfidf_dense') AS n1,
           count(*) FILTER (WHERE model = 'sequence') AS n2,
           max(prediction) FILTER (WHERE model = 'tfidf_dense') AS p1,
           max(prediction) FILTER (WHERE model = 'sequence') AS p2,
           bool_and(label IS NOT NULL) AS both_labelled
    FROM scored GROUP BY example_id
)
SELECT p1 AS dense_prediction, p2 AS sequence_prediction, count(*) AS examples,
       count(*) FILTER (WHERE both_labelled) AS labelled
FROM per_example
WHERE n1 = 1 AND n2 = 1
GROUP BY p1, p2
