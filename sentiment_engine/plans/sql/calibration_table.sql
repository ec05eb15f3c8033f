-- Mean score and observed positive rate per model and score band of width 0.1.
WITH s AS (
    SELECT model, label, score, least(floor(score * 10), 9)::INTEGER AS band
    FROM prediction_log WHERE label IS NOT NULL AND score IS NOT NULL
)
SELECT model, band, count(*) AS rows, avg(score) AS mean_score,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM s GROUP BY model, band
