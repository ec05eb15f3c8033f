-- Text-export lines with a text and a label that is a plain number equal to 0 or 1.
SELECT line_no, text, CAST(TRY_CAST(trim(label) AS DOUBLE) AS INTEGER) AS label
FROM text_lines
WHERE text IS NOT NULL AND label IS NOT NULL
  AND regexp_full_match(trim(label), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
  AND TRY_CAST(trim(label) AS DOUBLE) IN (0, 1)
