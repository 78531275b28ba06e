SELECT source_table, entity_id, last_valid_at, max(transaction_datetime) AS last_invalid_at, count(*) AS rejected_since
FROM (
    SELECT *, max(transaction_datetime) FILTER (is_valid) OVER (PARTITION BY source_table, entity_id) AS last_valid_at
    FROM any_event WHERE entity_id IS NOT NULL
)
WHERE last_valid_at IS NULL OR transaction_datetime > last_valid_at
GROUP BY ALL
