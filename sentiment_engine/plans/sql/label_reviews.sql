-- Usable reviews with label 1 when the rating is at least 3.
SELECT review_id, ingested_at, rating, CASE WHEN rating >= 3 THEN 1 ELSE 0 END AS label
FROM product_reviews
WHERE text IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
