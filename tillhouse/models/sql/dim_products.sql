SELECT product_id, title, category, description, image_url, price AS list_price,
       count(DISTINCT order_id) AS orders_containing_product,
       coalesce(sum(quantity), 0)::BIGINT AS total_units_sold,
       coalesce(sum(net), 0)::DOUBLE AS total_revenue,
       round((sum(unit_price) * 1000000)::BIGINT // count(unit_price) * 0.000001, 2)::DOUBLE AS avg_selling_price,
       round((sum(discount_pct) * 1000000)::BIGINT // count(discount_pct) * 0.000001, 2)::DOUBLE AS avg_discount_pct
FROM stg_products LEFT JOIN exact_lines USING (product_id)
GROUP BY ALL
