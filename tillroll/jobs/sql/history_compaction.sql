SELECT snapshot_date, transaction_date, count(*) AS row_count, count(*) - count(amount) AS null_value_count,
       round(sum(amount), 2)::DOUBLE AS value_sum
FROM history_row
GROUP BY ALL
