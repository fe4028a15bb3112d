, rejected AS (
  SELECT 'shoppers' AS source_table, reason, customer_id AS natural_key FROM cust_tagged WHERE reason IS NOT NULL
  UNION ALL SELECT 'shoppers', 'conflicting_duplicate', customer_id FROM cust_tagged
    WHERE reason IS NULL AND customer_id IN (SELECT customer_id FROM cust_conflict)
  UNION ALL SELECT 'products', reason, product_id FROM prod_tagged WHERE reason IS NOT NULL
  UNION ALL SELECT 'products', 'conflicting_duplicate', product_id FROM prod_tagged
    WHERE reason IS NULL AND product_id IN (SELECT product_id FROM prod_conflict)
  UNION ALL SELECT 'campaigns', reason, campaign_id FROM camp_tagged WHERE reason IS NOT NULL
  UNION ALL SELECT 'campaigns', 'conflicting_duplicate', campaign_id FROM camp_tagged
    WHERE reason IS NULL AND campaign_id IN (SELECT campaign_id FROM camp_conflict)
  UNION ALL SELECT 'purchases', 'date_out_of_range', transaction_id FROM cur
    WHERE NOT COALESCE(CAST(transaction_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31', false)
)
SELECT source_table, reason, count(*) AS rejected_rows, count(DISTINCT natural_key) AS rejected_keys
FROM rejected GROUP BY 1, 2
