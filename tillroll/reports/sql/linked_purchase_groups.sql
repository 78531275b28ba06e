WITH RECURSIVE links AS (
    SELECT DISTINCT purchase_id, prod_item_id FROM valid_purchase
), neighbours AS (
    SELECT DISTINCT a.prod_item_id AS item, b.prod_item_id AS other FROM links a JOIN links b USING (purchase_id)
    WHERE a.prod_item_id <> b.prod_item_id
), reached(item, label) AS (
    SELECT prod_item_id, min(purchase_id) FROM links WHERE prod_item_id IS NOT NULL GROUP BY ALL
    UNION
    SELECT other, label FROM reached JOIN neighbours USING (item)
), members AS (
    SELECT purchase_id, coalesce(min(label), purchase_id) AS group_id
    FROM links LEFT JOIN reached ON item = prod_item_id
    GROUP BY purchase_id
), sizes AS (
    SELECT group_id, count(DISTINCT purchase_id) AS group_purchases, count(DISTINCT prod_item_id) AS group_items
    FROM members JOIN links USING (purchase_id)
    GROUP BY ALL
)
SELECT purchase_id, group_id, group_purchases, group_items FROM members JOIN sizes USING (group_id)
