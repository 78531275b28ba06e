WITH approvals AS (
    SELECT purchase_id, min(transaction_datetime) AS approved_at, approved_at + INTERVAL 72 HOUR AS deadline
    FROM valid_purchase WHERE release_date IS NOT NULL AND purchase_status = 'APROVADA' GROUP BY purchase_id
), assignments AS (
    SELECT purchase_id, min(transaction_datetime) AS subsidiary_at
    FROM valid_extra WHERE subsidiary IS NOT NULL GROUP BY ALL
)
SELECT purchase_id, approved_at, subsidiary_at, if(subsidiary_at IS NULL, 'missing', 'late') AS alert
FROM approvals LEFT JOIN assignments USING (purchase_id)
WHERE deadline < (SELECT max(transaction_datetime) FROM any_event WHERE source_table <> 'product_item')
    AND (subsidiary_at IS NULL OR subsidiary_at > deadline)
