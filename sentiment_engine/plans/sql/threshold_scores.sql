-- Class and sentiment name of every logged score at the 0.5 cut-off.
SELECT prediction_id,
       CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction,
       CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 'Positive' ELSE 'Negative' END AS sentiment
FROM prediction_log
