WITH yearly AS (
    SELECT year(release_date)::INT AS release_year, producer_id, sum(amount) AS revenue
    FROM paid_sale WHERE producer_id IS NOT NULL GROUP BY ALL HAVING revenue > 0
), placed AS (
    SELECT *, row_number() OVER largest_first AS place, sum(revenue) OVER largest_first AS reached,
           sum(revenue) OVER (PARTITION BY release_year) AS whole
    FROM yearly
    WINDOW largest_first AS (PARTITION BY release_year ORDER BY revenue DESC, producer_id)
)
SELECT release_year, count(*) AS producer_count, sum(revenue)::DOUBLE AS total_revenue,
       max(revenue / whole) AS top_share, sum(revenue / whole) FILTER (place <= 50) AS top_50_share,
       min(place) FILTER (reached >= 0.8 * whole) AS producers_for_80_percent,
       sum((revenue / whole) ** 2) AS concentration_index
FROM placed
GROUP BY ALL
