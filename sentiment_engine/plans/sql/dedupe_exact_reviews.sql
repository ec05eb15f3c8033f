-- Each distinct review row once.
SELECT DISTINCT * FROM product_reviews
