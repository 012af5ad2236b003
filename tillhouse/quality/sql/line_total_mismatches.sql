SELECT order_id, product_id, quantity, unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total,
       expected::DOUBLE AS expected_total, (line_total - expected)::DOUBLE AS difference
FROM (SELECT *, round(unit_price * quantity, 2) AS expected FROM exact_lines)
WHERE abs(line_total - expected) > 0.01
