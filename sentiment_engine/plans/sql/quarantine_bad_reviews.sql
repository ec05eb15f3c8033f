-- Rows the preprocessing job drops, with the first reason that applies.
SELECT review_id, ingested_at,
       CASE WHEN text IS NULL THEN 'text_null'
            WHEN rating IS NULL THEN 'rating_null'
            ELSE 'rating_nan' END AS reason
FROM product_reviews
WHERE text IS NULL OR rating IS NULL OR isnan(rating)
