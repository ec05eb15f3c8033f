-- Rows and width of the raw table, the kept rows and the feature rows.
SELECT 'raw' AS stage, count(*) AS rows, 11 AS width FROM product_reviews
UNION ALL
SELECT 'kept', count(*), 3 FROM product_reviews
WHERE text IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
UNION ALL
SELECT 'features', count(*), 1000 FROM product_reviews
WHERE text IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
