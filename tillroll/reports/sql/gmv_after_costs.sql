WITH costs AS (
    SELECT purchase_id, true AS has_cost,
           order_transaction_cost_vat_value::DOUBLE::DECIMAL(18, 2) AS vat_amount,
           order_transaction_cost_installment_value::DOUBLE::DECIMAL(18, 2) AS installment_amount
    FROM order_transaction_cost_hist
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY
        transaction_datetime DESC, purchase_partition DESC NULLS LAST, order_transaction_cost_vat_value DESC NULLS LAST,
        order_transaction_cost_installment_value DESC NULLS LAST) = 1
)
SELECT date_trunc('month', order_date)::DATE AS order_month, subsidiary,
       coalesce(sum(amount), 0)::DOUBLE AS gmv,
       coalesce(sum(vat_amount), 0)::DOUBLE AS vat,
       coalesce(sum(installment_amount), 0)::DOUBLE AS installment_cost,
       sum(coalesce(amount, 0) - coalesce(vat_amount, 0) - coalesce(installment_amount, 0))::DOUBLE AS net_value,
       count(*) AS purchase_count, count(*) - count(has_cost) AS without_cost_count
FROM linked_purchase LEFT JOIN costs USING (purchase_id)
WHERE in_gmv
GROUP BY ALL
