SELECT 'customer_id' AS fk_column, customer_id AS key_value, count(*) AS row_count FROM cur
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'product_id', product_id, count(*) FROM cur
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'campaign_id', campaign_id, count(*) FROM cur
WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
GROUP BY 2
