-- STANDALONE
SELECT table_name, column_name, rule, CAST(max_allowed AS INTEGER) AS max_allowed, violation_count, max_seen FROM (
SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, 'too_long' AS rule, 10 AS max_allowed, count(*) FILTER (WHERE length(customer_id) > 10) AS violation_count, CAST(max(length(customer_id)) AS INTEGER) AS max_seen FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'gender' AS column_name, 'too_long' AS rule, 10 AS max_allowed, count(*) FILTER (WHERE length(gender) > 10) AS violation_count, CAST(max(length(gender)) AS INTEGER) AS max_seen FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'region' AS column_name, 'too_long' AS rule, 100 AS max_allowed, count(*) FILTER (WHERE length(region) > 100) AS violation_count, CAST(max(length(region)) AS INTEGER) AS max_seen FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'loyalty_tier' AS column_name, 'too_long' AS rule, 20 AS max_allowed, count(*) FILTER (WHERE length(loyalty_tier) > 20) AS violation_count, CAST(max(length(loyalty_tier)) AS INTEGER) AS max_seen FROM shoppers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'too_long' AS rule, 10 AS max_allowed, count(*) FILTER (WHERE length(product_id) > 10) AS violation_count, CAST(max(length(product_id)) AS INTEGER) AS max_seen FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, 'too_long' AS rule, 255 AS max_allowed, count(*) FILTER (WHERE length(product_name) > 255) AS violation_count, CAST(max(length(product_name)) AS INTEGER) AS max_seen FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, 'too_long' AS rule, 50 AS max_allowed, count(*) FILTER (WHERE length(category) > 50) AS violation_count, CAST(max(length(category)) AS INTEGER) AS max_seen FROM products
UNION ALL
SELECT 'products' AS table_name, 'brand' AS column_name, 'too_long' AS rule, 255 AS max_allowed, count(*) FILTER (WHERE length(brand) > 255) AS violation_count, CAST(max(length(brand)) AS INTEGER) AS max_seen FROM products
UNION ALL
SELECT 'products', 'base_price', 'out_of_precision', 10, count(*) FILTER (WHERE length(CAST(CAST(abs(base_price) * 100 AS DECIMAL(38,0)) AS VARCHAR)) > 10), CAST(max(length(CAST(CAST(abs(base_price) * 100 AS DECIMAL(38,0)) AS VARCHAR))) AS INTEGER) FROM products
UNION ALL
SELECT 'products', 'margin_pct', 'out_of_precision', 5, count(*) FILTER (WHERE length(CAST(CAST(abs(margin_pct) * 100 AS DECIMAL(38,0)) AS VARCHAR)) > 5), CAST(max(length(CAST(CAST(abs(margin_pct) * 100 AS DECIMAL(38,0)) AS VARCHAR))) AS INTEGER) FROM products
UNION ALL
SELECT 'campaigns' AS table_name, 'campaign_id' AS column_name, 'too_long' AS rule, 10 AS max_allowed, count(*) FILTER (WHERE length(campaign_id) > 10) AS violation_count, CAST(max(length(campaign_id)) AS INTEGER) AS max_seen FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'campaign_name' AS column_name, 'too_long' AS rule, 255 AS max_allowed, count(*) FILTER (WHERE length(campaign_name) > 255) AS violation_count, CAST(max(length(campaign_name)) AS INTEGER) AS max_seen FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'channel' AS column_name, 'too_long' AS rule, 50 AS max_allowed, count(*) FILTER (WHERE length(channel) > 50) AS violation_count, CAST(max(length(channel)) AS INTEGER) AS max_seen FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'target_category' AS column_name, 'too_long' AS rule, 50 AS max_allowed, count(*) FILTER (WHERE length(target_category) > 50) AS violation_count, CAST(max(length(target_category)) AS INTEGER) AS max_seen FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'target_audience' AS column_name, 'too_long' AS rule, 50 AS max_allowed, count(*) FILTER (WHERE length(target_audience) > 50) AS violation_count, CAST(max(length(target_audience)) AS INTEGER) AS max_seen FROM campaigns
UNION ALL
SELECT 'campaigns', 'budget_usd', 'out_of_precision', 12, count(*) FILTER (WHERE length(CAST(CAST(abs(budget_usd) * 100 AS DECIMAL(38,0)) AS VARCHAR)) > 12), CAST(max(length(CAST(CAST(abs(budget_usd) * 100 AS DECIMAL(38,0)) AS VARCHAR))) AS INTEGER) FROM campaigns
UNION ALL
SELECT 'campaigns', 'cpm', 'out_of_precision', 6, count(*) FILTER (WHERE length(CAST(CAST(abs(cpm) * 100 AS DECIMAL(38,0)) AS VARCHAR)) > 6), CAST(max(length(CAST(CAST(abs(cpm) * 100 AS DECIMAL(38,0)) AS VARCHAR))) AS INTEGER) FROM campaigns
UNION ALL
SELECT 'purchases' AS table_name, 'transaction_id' AS column_name, 'too_long' AS rule, 15 AS max_allowed, count(*) FILTER (WHERE length(transaction_id) > 15) AS violation_count, CAST(max(length(transaction_id)) AS INTEGER) AS max_seen FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'channel' AS column_name, 'too_long' AS rule, 20 AS max_allowed, count(*) FILTER (WHERE length(channel) > 20) AS violation_count, CAST(max(length(channel)) AS INTEGER) AS max_seen FROM purchases
UNION ALL
SELECT 'purchases', 'unit_price', 'out_of_precision', 10, count(*) FILTER (WHERE length(CAST(CAST(abs(unit_price) * 100 AS DECIMAL(38,0)) AS VARCHAR)) > 10), CAST(max(length(CAST(CAST(abs(unit_price) * 100 AS DECIMAL(38,0)) AS VARCHAR))) AS INTEGER) FROM purchases
UNION ALL
SELECT 'purchases', 'discount_pct', 'out_of_precision', 5, count(*) FILTER (WHERE length(CAST(CAST(abs(discount_pct) * 100 AS DECIMAL(38,0)) AS VARCHAR)) > 5), CAST(max(length(CAST(CAST(abs(discount_pct) * 100 AS DECIMAL(38,0)) AS VARCHAR))) AS INTEGER) FROM purchases
UNION ALL
SELECT 'purchases', 'total_amount', 'out_of_precision', 12, count(*) FILTER (WHERE length(CAST(CAST(abs(total_amount) * 100 AS DECIMAL(38,0)) AS VARCHAR)) > 12), CAST(max(length(CAST(CAST(abs(total_amount) * 100 AS DECIMAL(38,0)) AS VARCHAR))) AS INTEGER) FROM purchases
) WHERE violation_count > 0
