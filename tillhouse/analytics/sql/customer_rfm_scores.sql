WITH measures AS (
    SELECT user_id, DATE '2026-04-05' - max(order_date) AS recency_days, count(DISTINCT order_id) AS frequency,
           coalesce(sum(net), 0)::DOUBLE AS monetary
    FROM exact_lines WHERE order_date <= DATE '2026-04-05' GROUP BY user_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM measures
