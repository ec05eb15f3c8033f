-- Positive share per normalised category and UTC month of writing.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM product_reviews
    ) WHERE rn = 1
), kept AS (
    SELECT lower(trim(category)) AS category,
           strftime(timezone('UTC', created_at), '%Y-%m') AS month,
           CASE WHEN rating >= 3 THEN 1 ELSE 0 END AS label
    FROM latest
    WHERE text IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
)
SELECT category, month, count(*) AS reviews, sum(label) AS positive, sum(label) / count(*) AS positive_share
FROM kept
GROUP BY category, month
