valid_purchase AS (
    SELECT * FROM purchase WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL
),

valid_item AS (
    SELECT * FROM product_item WHERE prod_item_id IS NOT NULL AND purchase_value > 0
),

valid_extra AS (
    SELECT * FROM purchase_extra_info WHERE purchase_id IS NOT NULL
),

-- Every event of the three sources, with whether it is valid.
any_event AS (
    SELECT 'purchase' AS source_table, purchase_id AS entity_id, transaction_datetime,
           purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL AS is_valid
    FROM purchase
    UNION ALL
    SELECT 'product_item', prod_item_id, transaction_datetime,
           prod_item_id IS NOT NULL AND coalesce(purchase_value > 0, false)
    FROM product_item
    UNION ALL
    SELECT 'purchase_extra_info', purchase_id, transaction_datetime, purchase_id IS NOT NULL
    FROM purchase_extra_info
),

-- Valid events, numbered within their id so that the greatest seq is the state.
purchase_seq AS (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY
        transaction_datetime, buyer_id NULLS FIRST, prod_item_id NULLS FIRST, order_date, release_date NULLS FIRST,
        producer_id NULLS FIRST, purchase_partition NULLS FIRST, prod_item_partition NULLS FIRST,
        purchase_total_value NULLS FIRST, purchase_status, transaction_date) AS seq
    FROM valid_purchase
),

item_seq AS (
    SELECT *, purchase_value::DOUBLE::DECIMAL(18, 2) AS amount,
        row_number() OVER (PARTITION BY prod_item_id ORDER BY
            transaction_datetime, prod_item_partition NULLS FIRST, product_id NULLS FIRST,
            item_quantity NULLS FIRST, purchase_value, transaction_date) AS seq
    FROM valid_item
),

extra_seq AS (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY
        transaction_datetime, purchase_partition NULLS FIRST, subsidiary NULLS FIRST, transaction_date) AS seq
    FROM valid_extra
),

purchase_state AS (
    SELECT * EXCLUDE (seq) FROM purchase_seq QUALIFY seq = max(seq) OVER (PARTITION BY purchase_id)
),

item_state AS (
    SELECT * EXCLUDE (seq) FROM item_seq QUALIFY seq = max(seq) OVER (PARTITION BY prod_item_id)
),

extra_state AS (
    SELECT * EXCLUDE (seq) FROM extra_seq QUALIFY seq = max(seq) OVER (PARTITION BY purchase_id)
),

-- One valid purchase event per id and timestamp.
purchase_moment AS (
    SELECT * EXCLUDE (seq) FROM purchase_seq
    QUALIFY seq = max(seq) OVER (PARTITION BY purchase_id, transaction_datetime)
),

linked_purchase AS (
    SELECT p.*, i.product_id, i.item_quantity, i.amount, e.subsidiary,
           i.transaction_datetime AS item_at, e.transaction_datetime AS extra_at,
           (SELECT min(transaction_datetime) FROM valid_purchase v
            WHERE v.purchase_id = p.purchase_id) AS first_seen_at,
           p.release_date IS NOT NULL AND p.purchase_status = 'APROVADA' AND e.subsidiary IS NOT NULL AS in_gmv
    FROM purchase_state p
    LEFT JOIN item_state i ON i.prod_item_id = p.prod_item_id
    LEFT JOIN extra_state e ON e.purchase_id = p.purchase_id
),

-- The snapshot of 2023-02-14 from all events.
fresh_snapshot AS (
    SELECT DATE '2023-02-14' AS snapshot_date, purchase_id, order_date, release_date, purchase_status,
           amount::DOUBLE AS purchase_value, subsidiary, order_date AS transaction_date
    FROM linked_purchase WHERE in_gmv
),

event_day AS (
    SELECT DISTINCT transaction_datetime::DATE AS day FROM any_event
),

-- An event is the state at the end of the days from its own until just before the next event's.
purchase_span AS (
    SELECT *, transaction_datetime::DATE AS since,
           lead(transaction_datetime::DATE, 1, DATE '9999-12-31') OVER (PARTITION BY purchase_id ORDER BY seq) AS until
    FROM purchase_seq
),

item_span AS (
    SELECT *, transaction_datetime::DATE AS since,
           lead(transaction_datetime::DATE, 1, DATE '9999-12-31') OVER (PARTITION BY prod_item_id ORDER BY seq) AS until
    FROM item_seq
),

extra_span AS (
    SELECT *, transaction_datetime::DATE AS since,
           lead(transaction_datetime::DATE, 1, DATE '9999-12-31') OVER (PARTITION BY purchase_id ORDER BY seq) AS until
    FROM extra_seq
),

-- A purchase's linked state on each day on which anything was sent about it, until the next such day.
linked_span AS (
    SELECT d.purchase_id, d.since,
           lead(d.since, 1, DATE '9999-12-31') OVER (PARTITION BY d.purchase_id ORDER BY d.since) AS until,
           p.order_date, p.release_date, p.purchase_status, i.amount, e.subsidiary,
           p.release_date IS NOT NULL AND p.purchase_status = 'APROVADA' AND e.subsidiary IS NOT NULL AS in_gmv
    FROM (
        SELECT purchase_id, since FROM purchase_span
        UNION SELECT purchase_id, since FROM extra_span
        UNION SELECT purchase_id, since
        FROM (SELECT DISTINCT purchase_id, prod_item_id FROM purchase_span)
        JOIN (SELECT DISTINCT prod_item_id, since FROM item_span) USING (prod_item_id)
    ) d
    JOIN purchase_span p
        ON p.since < p.until AND p.purchase_id = d.purchase_id AND p.since <= d.since AND d.since < p.until
    LEFT JOIN item_span i
        ON i.since < i.until AND i.prod_item_id = p.prod_item_id AND i.since <= d.since AND d.since < i.until
    LEFT JOIN extra_span e
        ON e.since < e.until AND e.purchase_id = d.purchase_id AND e.since <= d.since AND d.since < e.until
),

-- The snapshot of every day from December 2022 to February 2023, each from the events known by its end.
rebuilt_snapshot AS (
    SELECT day::DATE AS snapshot_date, purchase_id, order_date, release_date, purchase_status,
           amount::DOUBLE AS purchase_value, subsidiary, order_date AS transaction_date
    FROM generate_series(DATE '2022-12-01', DATE '2023-02-28', INTERVAL 1 DAY) days(day)
    JOIN linked_span ON since <= day AND day < until
    WHERE in_gmv
),

-- One history row per snapshot and purchase.
history_row AS (
    SELECT *, purchase_value::DECIMAL(18, 6) AS amount FROM gmv_purchase_snapshot
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, purchase_id ORDER BY order_date DESC, release_date DESC,
        purchase_status DESC, purchase_value DESC NULLS LAST, subsidiary DESC, transaction_date DESC) = 1
),

newest_row AS (
    SELECT * FROM history_row QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY purchase_id)
),

history_run AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
           row_number() OVER (ORDER BY snapshot_date) AS run_number
    FROM (SELECT DISTINCT snapshot_date FROM gmv_purchase_snapshot)
),

-- Each purchase's row in a run (newer) and in the run before it (older).
run_pair AS (
    SELECT snapshot_date, previous_date, purchase_id, older, newer
    FROM (SELECT r.snapshot_date, r.previous_date, h.purchase_id, h AS older
          FROM history_run r JOIN history_row h ON h.snapshot_date = r.previous_date)
    FULL JOIN (SELECT r.snapshot_date, r.previous_date, h.purchase_id, h AS newer
               FROM history_run r JOIN history_row h ON h.snapshot_date = r.snapshot_date
               WHERE r.previous_date IS NOT NULL)
    USING (snapshot_date, previous_date, purchase_id)
),

paid_sale AS (
    SELECT p.producer_id, i.product_id, p.release_date, i.purchase_value::DOUBLE::DECIMAL(18, 2) AS amount
    FROM (
        SELECT * FROM purchase WHERE purchase_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY
            transaction_datetime DESC, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST,
            order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST,
            purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST) = 1
    ) p
    JOIN (
        SELECT * FROM product_item
        QUALIFY row_number() OVER (PARTITION BY prod_item_id ORDER BY
            transaction_datetime DESC, prod_item_partition DESC NULLS LAST, product_id DESC NULLS LAST,
            item_quantity DESC NULLS LAST, purchase_value DESC NULLS LAST) = 1
    ) i USING (prod_item_id, prod_item_partition)
    WHERE p.release_date IS NOT NULL
),

-- One record per logged run.
logged_run AS (
    SELECT *, status IS DISTINCT FROM 'SUCCESS' AS failed FROM snapshot_run_log
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY finished_at DESC NULLS LAST, lake_id DESC,
        snapshot_date DESC, status DESC NULLS LAST, rows_received DESC NULLS LAST, rows_discarded DESC NULLS LAST,
        rows_deduplicated DESC NULLS LAST, rows_written DESC NULLS LAST, gmv DESC NULLS LAST, started_at DESC,
        duration_seconds DESC NULLS LAST, error_message DESC NULLS LAST) = 1
)
