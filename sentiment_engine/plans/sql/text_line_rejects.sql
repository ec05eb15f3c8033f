-- Text-export lines that cannot be used, with the first reason that applies.
WITH r AS (
    SELECT line_no,
           CASE WHEN text IS NULL THEN 'text_null'
                WHEN label IS NULL THEN 'label_null'
                WHEN label = 'label' THEN 'header'
                WHEN NOT regexp_full_match(trim(label), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                     OR TRY_CAST(trim(label) AS DOUBLE) NOT IN (0, 1) THEN 'label_invalid'
           END AS reason
    FROM text_lines
)
SELECT line_no, reason FROM r WHERE reason IS NOT NULL
