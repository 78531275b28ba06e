WITH ages AS (
    SELECT age_days, DATE '2023-02-14' - age_days::INT AS young_day FROM range(31) ages(age_days)
), known AS (
    SELECT age_days, young_day,
           coalesce(sum(amount) FILTER (order_date = young_day), 0) AS young,
           coalesce(sum(amount) FILTER (order_date <= DATE '2023-01-15'), 0) AS settled
    FROM ages
    LEFT JOIN (SELECT * FROM linked_span WHERE in_gmv)
        ON since - order_date <= age_days AND age_days < until - order_date
    GROUP BY ALL
)
SELECT young_day AS order_date, age_days, young::DOUBLE AS known_gmv,
       (SELECT settled FROM known WHERE age_days = 30) / nullif(settled, 0) AS factor,
       young * (SELECT settled FROM known WHERE age_days = 30)::DOUBLE / nullif(settled, 0) AS settled_estimate
FROM known
WHERE age_days < 30
