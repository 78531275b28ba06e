WITH sends AS (
    SELECT *, struct_pack(buyer_id, prod_item_id, order_date, release_date, producer_id, purchase_partition,
                          prod_item_partition, purchase_total_value, purchase_status) AS payload,
           lag(transaction_datetime) OVER (PARTITION BY purchase_id ORDER BY transaction_datetime) AS previous_at,
           max(transaction_datetime) OVER (PARTITION BY purchase_id) AS final_at
    FROM purchase_moment
    QUALIFY payload IS DISTINCT FROM lag(payload) OVER (PARTITION BY purchase_id ORDER BY transaction_datetime)
)
SELECT purchase_id, row_number() OVER in_time AS version, transaction_datetime, purchase_status, release_date,
       coalesce(lead(previous_at) OVER in_time, final_at) AS last_sent_at
FROM sends
WINDOW in_time AS (PARTITION BY purchase_id ORDER BY transaction_datetime)
