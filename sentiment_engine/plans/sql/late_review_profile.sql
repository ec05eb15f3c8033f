-- Arrival delay per UTC month of writing, each (review_id, ingested_at) once.
WITH rows_once AS (
    SELECT DISTINCT review_id, ingested_at, created_at FROM product_reviews
), delays AS (
    SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month,
           (epoch_us(ingested_at) - epoch_us(created_at)) / 3600000000.0 AS hours
    FROM rows_once
)
SELECT month, count(*) AS rows,
       count(*) FILTER (WHERE hours > 48) AS late_2d,
       count(*) FILTER (WHERE hours > 720) AS late_30d,
       max(hours) AS max_delay_hours
FROM delays
GROUP BY month
