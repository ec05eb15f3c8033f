-- Review rows with a text and a rating that is a number, all columns unchanged.
SELECT *
FROM product_reviews
WHERE text IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
