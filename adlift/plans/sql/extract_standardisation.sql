-- standalone
WITH coded(t, c, v) AS (
  SELECT 'shoppers', 'gender', gender FROM shoppers UNION ALL SELECT 'shoppers', 'loyalty_tier', loyalty_tier FROM shoppers
  UNION ALL SELECT 'products', 'category', category FROM products UNION ALL SELECT 'campaigns', 'target_category', target_category FROM campaigns
  UNION ALL SELECT 'campaigns', 'channel', channel FROM campaigns UNION ALL SELECT 'purchases', 'channel', channel FROM purchases
),
standard(c, s) AS (VALUES
  ('gender', 'M'), ('gender', 'F'), ('gender', 'Other'), ('loyalty_tier', 'Bronze'), ('loyalty_tier', 'Silver'), ('loyalty_tier', 'Gold'),
  ('loyalty_tier', 'Platinum'), ('category', 'Electronics'), ('category', 'Apparel'), ('category', 'Grocery'), ('category', 'Home & Garden'),
  ('category', 'Toys'), ('category', 'Beauty'), ('ad', 'display'), ('ad', 'search'), ('ad', 'social'), ('ad', 'email'),
  ('ad', 'sponsored_product'), ('sale', 'online'), ('sale', 'in_store'), ('sale', 'mobile_app')
),
spelled AS (
  SELECT t, coded.c, v, s FROM coded LEFT JOIN standard
    ON standard.c = CASE WHEN coded.c = 'target_category' THEN 'category' WHEN t = 'campaigns' THEN 'ad' WHEN t = 'purchases' THEN 'sale' ELSE coded.c END
   AND replace(translate(lower(trim(v)), '-_', '  '), 'and', '&') = translate(lower(s), '-_', '  ')
),
used(c, v) AS (
  SELECT 'customer_id', customer_id FROM purchases UNION ALL SELECT 'product_id', product_id FROM purchases
  UNION ALL SELECT 'campaign_id', campaign_id FROM purchases
),
ids(c, id) AS (
  SELECT 'customer_id', customer_id FROM shoppers UNION SELECT 'product_id', product_id FROM products
  UNION SELECT 'campaign_id', campaign_id FROM campaigns
),
alike AS (SELECT c, lower(trim(id)) AS k, min(id) AS id FROM ids GROUP BY 1, 2 HAVING count(*) = 1),
unknown AS (SELECT u.c, v, id FROM used u LEFT JOIN alike a ON a.c = u.c AND a.k = lower(trim(v)) WHERE (u.c, v) NOT IN (SELECT c, id FROM ids WHERE id IS NOT NULL) AND v IS NOT NULL)
SELECT t, c, count(*) FILTER (v <> s), count(*) FILTER (v IS NOT NULL AND s IS NULL) FROM spelled GROUP BY 1, 2
UNION ALL
SELECT 'purchases', n.c, count(unknown.c) FILTER (id IS NOT NULL), count(unknown.c) FILTER (id IS NULL)
FROM (VALUES ('customer_id'), ('product_id'), ('campaign_id')) n(c) LEFT JOIN unknown ON unknown.c = n.c GROUP BY 1, 2
