-- Mean binary cross-entropy per model with scores clipped to [1e-7, 1 - 1e-7].
WITH s AS (
    SELECT model, label, least(greatest(score, 1e-7), 1 - 1e-7) AS p
    FROM prediction_log WHERE label IS NOT NULL AND score IS NOT NULL
)
SELECT model, count(*) AS rows, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss
FROM s GROUP BY model
