WITH raw_orders AS (SELECT * FROM order_records)
SELECT line.run_date, order_id, order_date, line.product_id, unit_price::DOUBLE AS unit_price,
       listing.run_date AS catalog_date, price AS catalog_price,
       round(unit_price - price::DECIMAL(20, 6), 2)::DOUBLE AS price_gap
FROM <exact_lines> AS line
ASOF LEFT JOIN daily_catalogues AS listing
    ON line.product_id = listing.product_id AND line.order_date >= listing.run_date
