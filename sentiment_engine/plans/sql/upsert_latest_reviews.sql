-- The row with the greatest ingested_at for every review_id.
SELECT review_id, product_id, user_id, category, rating, title, text, helpful_votes, verified,
       created_at, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
    FROM product_reviews
)
WHERE rn = 1
