-- Rating sentiment per product over the latest usable version of each review.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
        FROM product_reviews
    ) WHERE rn = 1
), kept AS (
    SELECT product_id, rating, CASE WHEN rating >= 3 THEN 1 ELSE 0 END AS label
    FROM latest
    WHERE text IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
)
SELECT product_id, count(*) AS reviews, sum(label) AS positive,
       sum(label) / count(*) AS positive_share, avg(rating) AS mean_rating
FROM kept
GROUP BY product_id
