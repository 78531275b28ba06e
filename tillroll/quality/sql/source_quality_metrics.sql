SELECT source_table, count(is_valid) AS rows_received, count(*) FILTER (NOT is_valid) AS rows_discarded,
       100 * rows_discarded / nullif(rows_received, 0) AS invalid_percent,
       count(*) FILTER (is_valid) - count(DISTINCT entity_id) FILTER (is_valid) AS events_deduplicated,
       count(DISTINCT entity_id) FILTER (is_valid) AS rows_kept
FROM (VALUES ('purchase'), ('product_item'), ('purchase_extra_info')) sources(source_table)
LEFT JOIN any_event USING (source_table)
GROUP BY source_table
