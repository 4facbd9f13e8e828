-- Lines whose total is not unit price times quantity.
SELECT line_id, order_number, total_price, unit_price * product_quantity AS expected_total,
       abs(total_price - expected_total) < 0.005::DOUBLE AS rounding_only
FROM order_lines WHERE expected_total <> total_price
