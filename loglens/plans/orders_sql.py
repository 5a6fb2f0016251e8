"""Reference SQL (DuckDB dialect) for the purchase-log jobs."""

from __future__ import annotations

from loglens.plans.geo_sql import RULES_CTE

# Well-formed orders once per (file, line_no), located to the accepted rules.
ORDERS_CTE = r"""
order_fields AS (
  SELECT file, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM purchase_log
),
order_rows AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, f[1] AS user_id, f[3] AS category, f[4] AS product,
         CAST(f[5] AS BIGINT) AS price, string_split(f[2], '.') AS o
  FROM order_fields
  WHERE len(f) = 5 AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[5] AS HUGEINT) < 2147483648
    AND regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
),
orders AS (
  SELECT file, line_no, user_id, category, product, price,
         CAST(o[1] AS BIGINT) * 16777216 + CAST(o[2] AS BIGINT) * 65536
           + CAST(o[3] AS BIGINT) * 256 + CAST(o[4] AS BIGINT) AS ip_num
  FROM order_rows
  WHERE CAST(o[1] AS INT) <= 255 AND CAST(o[2] AS INT) <= 255 AND CAST(o[3] AS INT) <= 255 AND CAST(o[4] AS INT) <= 255
),
located_orders AS (
  SELECT o.*, coalesce(r.province, 'unknown') AS province, coalesce(r.city, 'unknown') AS city
  FROM orders o LEFT JOIN accepted r ON o.ip_num BETWEEN r.lo AND r.hi
)"""

TAGS_CTE = r"""
tag_fields AS (
  SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM product_tags
),
labels AS (SELECT DISTINCT f[2] AS product, f[3] AS label FROM tag_fields WHERE len(f) >= 3 AND f[3] <> '')"""

LABELS_CTE = TAGS_CTE + r""",
labelled AS (SELECT o.user_id, o.product, l.label FROM orders o JOIN labels l ON o.product = l.product)"""

LOAD_PURCHASES_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE}
SELECT file, line_no, user_id, ip_num, category, product, price FROM orders"""

PROVINCE_REVENUE_REPORT_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE}
SELECT province, CAST(sum(price) AS BIGINT) AS revenue FROM located_orders GROUP BY province"""

TOP_CITY_PER_PROVINCE_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE},
counts AS (SELECT province, city, count(*) AS n FROM located_orders GROUP BY 1, 2)
SELECT province, city FROM (
  SELECT province, city, row_number() OVER (PARTITION BY province ORDER BY n DESC, city COLLATE "C") AS rn FROM counts)
WHERE rn = 1"""

PRODUCT_REVENUE_REPORT_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE}
SELECT product, CAST(sum(price) AS BIGINT) AS revenue FROM orders GROUP BY product
ORDER BY revenue DESC, product COLLATE "C" """

LOAD_PRODUCT_TAGS_SQL = f"WITH {TAGS_CTE} SELECT product, label FROM labels"

LABELLED_PURCHASES_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE}, {LABELS_CTE}
SELECT user_id, product, label FROM labelled
ORDER BY user_id COLLATE "C", product COLLATE "C", label COLLATE "C" """

BUYERS_PER_LABEL_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE}, {LABELS_CTE}
SELECT label, count(DISTINCT user_id) AS buyers, count(*) AS purchases FROM labelled GROUP BY label"""

DAILY_REVENUE_BY_PROVINCE_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE}
SELECT CAST(regexp_extract(file, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE) AS day, province,
       count(*) AS orders, CAST(sum(price) AS BIGINT) AS revenue
FROM located_orders GROUP BY 1, 2"""

PROVINCE_REVENUE_SHARE_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE},
rev AS (SELECT province, CAST(sum(price) AS BIGINT) AS revenue FROM located_orders GROUP BY province)
SELECT province, revenue, CAST(revenue AS DOUBLE) / sum(revenue) OVER () AS share,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS rank
FROM rev"""

REVENUE_BY_CATEGORY_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE}
SELECT category, count(*) AS orders, count(DISTINCT user_id) AS buyers, CAST(sum(price) AS BIGINT) AS revenue
FROM orders GROUP BY category"""

MULTI_ADDRESS_BUYERS_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE}
SELECT user_id, count(DISTINCT ip_num) AS addresses, count(*) AS orders, CAST(sum(price) AS BIGINT) AS revenue
FROM orders GROUP BY user_id HAVING count(DISTINCT ip_num) >= 2"""

HOURLY_REVENUE_BY_CATEGORY_SQL = r"""WITH fields AS (
  SELECT file, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM timed_purchases
),
timed AS (
  SELECT DISTINCT ON (file, line_no) f, string_split(f[3], '.') AS o,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[1], '%Y-%m-%dT%H:%M:%S') END AS t
  FROM fields
  WHERE len(f) = 6 AND regexp_full_match(f[6], '[0-9]+') AND TRY_CAST(f[6] AS HUGEINT) < 2147483648
    AND regexp_full_match(f[3], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
)
SELECT date_trunc('hour', t) AS hour, f[4] AS category, count(*) AS orders, CAST(sum(CAST(f[6] AS BIGINT)) AS BIGINT) AS revenue
FROM timed
WHERE t IS NOT NULL AND len(list_filter(o, lambda part: CAST(part AS INT) > 255)) = 0
GROUP BY 1, 2"""

BUYER_PROFILES_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE}, {LABELS_CTE},
provinces AS (
  SELECT user_id, province FROM located_orders GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, province COLLATE "C") = 1
),
categories AS (
  SELECT user_id, category FROM orders GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category COLLATE "C") = 1
),
per_label AS (SELECT user_id, label, count(*) AS purchases FROM labelled GROUP BY 1, 2),
interests AS (
  SELECT user_id, list({{'label': label, 'purchases': purchases}} ORDER BY purchases DESC, label COLLATE "C") AS labels
  FROM per_label GROUP BY 1
),
totals AS (SELECT user_id, count(*) AS orders, CAST(sum(price) AS BIGINT) AS revenue FROM orders GROUP BY 1)
SELECT user_id, t.orders, revenue, province, category, coalesce(labels, []) AS labels
FROM totals t JOIN provinces USING (user_id) JOIN categories USING (user_id) LEFT JOIN interests USING (user_id)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {RULES_CTE}, {ORDERS_CTE},
baskets AS (SELECT DISTINCT user_id, product FROM orders),
buyers AS (SELECT product, count(*) AS buyers FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product, b.product AS companion, count(*) AS common_buyers
  FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.product <> b.product GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product ORDER BY common_buyers DESC, companion COLLATE "C") AS INT) AS rank FROM pairs
)
SELECT product, rank, companion, common_buyers, common_buyers / CAST(buyers AS DOUBLE) AS share
FROM ranked JOIN buyers USING (product) WHERE rank <= 5"""
