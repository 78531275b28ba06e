WITH approvals AS (
    SELECT purchase_id, prod_item_id, transaction_datetime AS approved_at FROM purchase_seq
    WHERE purchase_status = 'APROVADA' AND release_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime, seq DESC) = 1
), priced AS (
    SELECT purchase_id, prod_item_id, approved_at,
           arg_max(amount, seq) FILTER (transaction_datetime <= approved_at) AS earlier, arg_max(amount, seq) AS latest
    FROM approvals JOIN item_seq USING (prod_item_id)
    GROUP BY ALL
)
SELECT purchase_id, prod_item_id, approved_at, earlier::DOUBLE AS value_at_approval, latest::DOUBLE AS current_value,
       (latest - earlier)::DOUBLE AS drift
FROM priced
WHERE earlier <> latest
