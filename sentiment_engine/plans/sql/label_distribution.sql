-- Usable reviews per label with their share of all usable reviews.
WITH labelled AS (
    SELECT CASE WHEN rating >= 3 THEN 1 ELSE 0 END AS label
    FROM product_reviews
    WHERE text IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
)
SELECT label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM labelled
GROUP BY label
ORDER BY rows DESC, label
