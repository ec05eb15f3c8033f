-- Class-1 counts, precision and recall per model at cut-offs 0.1 to 0.9.
WITH s AS (
    SELECT model, label, score FROM prediction_log WHERE label IS NOT NULL AND score IS NOT NULL
), cuts AS (
    SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS cutoff
), counts AS (
    SELECT model, cutoff,
           count(*) FILTER (WHERE score > cutoff AND label = 1) AS tp,
           count(*) FILTER (WHERE score > cutoff AND label <> 1) AS fp,
           count(*) FILTER (WHERE score <= cutoff AND label = 1) AS fn,
           count(*) FILTER (WHERE score <= cutoff AND label <> 1) AS tn
    FROM s, cuts
    GROUP BY model, cutoff
)
SELECT model, cutoff, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM counts
