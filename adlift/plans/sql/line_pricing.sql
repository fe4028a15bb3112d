, priced AS (
  SELECT c.transaction_id, c.product_id, p.base_price, c.discount_pct, c.quantity,
         CAST(round(p.base_price * (1 - c.discount_pct), 2) AS DECIMAL(10,2)) AS expected_unit_price,
         c.unit_price, c.total_amount
  FROM cur c JOIN dim_product p ON c.product_id = p.product_id
  WHERE p.base_price IS NOT NULL AND c.quantity IS NOT NULL
)
SELECT transaction_id, product_id, base_price, discount_pct, quantity, expected_unit_price,
       CAST(round(expected_unit_price * quantity, 2) AS DECIMAL(12,2)) AS expected_total,
       unit_price, total_amount,
       unit_price = expected_unit_price AS price_ok,
       COALESCE(total_amount = CAST(round(expected_unit_price * quantity, 2) AS DECIMAL(12,2)), false) AS total_ok
FROM priced
