WITH allowed(column_name, allowed_value) AS (
    SELECT 'purchase_status', unnest(['INICIADA', 'APROVADA', 'CANCELADA', 'REEMBOLSADA'])
    UNION ALL SELECT 'subsidiary', unnest(['nacional', 'internacional'])
), sent AS (
    SELECT 'purchase_status' AS column_name, purchase_status AS raw_value, purchase_id, 20 AS max_length FROM purchase
    UNION ALL SELECT 'subsidiary', subsidiary, purchase_id, 100 FROM purchase_extra_info
)
SELECT s.column_name, raw_value, count(*) AS event_count, count(DISTINCT purchase_id) AS purchase_count,
       length(raw_value) > max_length AS too_long, allowed_value AS suggested_value
FROM sent s
LEFT JOIN allowed a ON a.column_name = s.column_name
    AND lower(allowed_value) = lower(regexp_extract(raw_value, '^[ \x{A0}]*([A-Za-z]+)[ \x{A0}]*$', 1))
WHERE raw_value IS NOT NULL AND raw_value IS DISTINCT FROM allowed_value
GROUP BY ALL
