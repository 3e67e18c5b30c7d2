"""Expected-result SQL (DuckDB dialect) stating what each named query returns.

The tables are views under their own names (``raw_orders``, ``order_feed``,
``legacy_orders``, ``region_coords``).  Tests run these statements and the
Spark queries over the same files and compare the rows.  Queries whose
result is approximate or is a set of written files have no statement here.
"""

from __future__ import annotations

from orderlens.operators.cleaning_sql import (
    CLEAN_ORDERS_SQL,
    clean_sql,
    num_sql,
    over_clean,
    over_prepared,
    title_sql,
)

MONEY = "CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE)"


def r2(x: str) -> str:
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


def exact_mean_2(x: str) -> str:
    """Mean at 6 decimals, rounded to 2 places with halves to even, in integers."""
    num = f"CAST(sum(CAST({x} AS DECIMAL(24,6))) * 1000000 AS HUGEINT)"
    den = "(count(*) * 10000)"
    q = f"(({num}) // {den})"
    r = f"(({num}) % {den})"
    return f"(CAST({q} + CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100.0)"


HOUR_BIN = "CASE WHEN order_hour >= 0 AND order_hour < 9 THEN '0–8' WHEN order_hour >= 9 AND order_hour < 17 THEN '9–16' WHEN order_hour >= 17 AND order_hour < 24 THEN '17–23' END"
MAP_CENTER_LAT, MAP_CENTER_LON = 20.5937, 78.9629

PRODUCT_SUMMARY_BODY = f"""
SELECT product, {r2(MONEY)} AS total_revenue, {r2('sum(qty)')} AS total_qty,
       {exact_mean_2('unit_price')} AS avg_unit_price,
       CAST(count_if(is_fraud) AS BIGINT) AS fraud_count, CAST(count(order_id) AS BIGINT) AS order_count
FROM clean WHERE product IS NOT NULL GROUP BY product"""
PRODUCT_SUMMARY_SQL = over_clean(PRODUCT_SUMMARY_BODY)

REGION_SUMMARY_BODY = f"""
SELECT region, {r2(MONEY)} AS total_revenue, CAST(count(order_id) AS BIGINT) AS order_count,
       CAST(count_if(is_fraud) AS BIGINT) AS fraud_count
FROM clean WHERE region IS NOT NULL GROUP BY region"""
REGION_SUMMARY_SQL = over_clean(REGION_SUMMARY_BODY)

MONTHLY_REVENUE_BODY = f"""
SELECT order_month, product, {MONEY} AS revenue FROM clean WHERE product IS NOT NULL GROUP BY order_month, product"""
MONTHLY_REVENUE_SQL = over_clean(MONTHLY_REVENUE_BODY)

DAILY_REVENUE_BODY = f"""
SELECT CAST(day(order_date) AS INTEGER) AS order_day, product, {MONEY} AS revenue
FROM clean WHERE product IS NOT NULL GROUP BY 1, 2"""
DAILY_REVENUE_SQL = over_clean(DAILY_REVENUE_BODY)

HOUR_HEATMAP_BODY = f"""
SELECT product, hour_bin, {exact_mean_2('revenue')} AS revenue
FROM (SELECT *, {HOUR_BIN} AS hour_bin FROM clean) WHERE product IS NOT NULL GROUP BY product, hour_bin"""
HOUR_HEATMAP_SQL = over_clean(HOUR_HEATMAP_BODY)

OVERVIEW_BODY = f"""
SELECT CAST(count(*) AS BIGINT) AS total_orders, {r2('coalesce(' + MONEY + ', 0.0)')} AS total_revenue,
       CAST(count_if(is_fraud) AS BIGINT) AS total_fraud,
       coalesce(list(DISTINCT product ORDER BY product) FILTER (WHERE product IS NOT NULL), []) AS products,
       coalesce(list(DISTINCT region ORDER BY region) FILTER (WHERE region IS NOT NULL), []) AS regions
FROM clean"""
OVERVIEW_SQL = over_clean(OVERVIEW_BODY)

CALENDAR_REVENUE_SQL = over_clean(f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month, product,
       {MONEY} AS revenue, CAST(count(*) AS BIGINT) AS order_count
FROM clean WHERE product IS NOT NULL GROUP BY 1, 2, 3""")

CALENDAR_DAILY_REVENUE_SQL = over_clean(f"""
SELECT CAST(order_date AS DATE) AS calendar_date, product, {MONEY} AS revenue, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count_if(is_fraud) AS BIGINT) AS fraud_count
FROM clean WHERE product IS NOT NULL GROUP BY 1, 2""")

REGION_PRODUCT_REVENUE_SQL = over_clean(f"""
SELECT region, product, {MONEY} AS revenue, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count_if(is_fraud) AS BIGINT) AS fraud_count
FROM clean WHERE region IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2""")

HOUR_BINS_SQL = over_clean(f"""
SELECT order_hour, {HOUR_BIN} AS hour_bin, CAST(count(*) AS BIGINT) AS order_count FROM clean GROUP BY order_hour""")

FRAUD_ORDERS_BODY = """
SELECT order_id, product, region, revenue, strftime(order_date, '%Y-%m-%d %H:%M') AS order_date FROM clean WHERE is_fraud"""
FRAUD_ORDERS_SQL = over_clean(FRAUD_ORDERS_BODY)

ORDERS_EXPORT_BODY = f"""
SELECT order_id, product, category, region, {r2('qty')} AS qty, {r2('unit_price')} AS unit_price,
       {r2('discount')} AS discount, {r2('revenue')} AS revenue, is_fraud, order_month, order_hour FROM clean"""
ORDERS_EXPORT_SQL = over_clean(ORDERS_EXPORT_BODY)

ORDERS_PAGE_SQL = over_clean(f"""
, export AS ({ORDERS_EXPORT_BODY})
SELECT *, (SELECT CAST(count(*) AS BIGINT) FROM export) AS total, 0 AS page_offset, 50 AS page_limit
FROM export
ORDER BY order_id NULLS FIRST, product NULLS FIRST, category NULLS FIRST, region NULLS FIRST, qty NULLS FIRST,
         unit_price NULLS FIRST, discount NULLS FIRST, revenue NULLS FIRST, is_fraud NULLS FIRST,
         order_month NULLS FIRST, order_hour NULLS FIRST
LIMIT 50""")

ORDER_REVENUE_SQL = over_clean("SELECT order_id, qty, unit_price, discount, revenue FROM clean")
FLAG_FRAUD_SQL = over_clean("SELECT order_id, revenue, is_fraud FROM clean")

REVENUE_STATS_SQL = over_clean("""
SELECT CAST(count(*) AS BIGINT) AS row_count, avg(revenue) AS mean_revenue, stddev_samp(revenue) AS std_revenue,
       avg(revenue) + 3.0 * stddev_samp(revenue) AS threshold FROM clean""")

QUALITY_CHECKS_SQL = over_clean("""
SELECT CAST(count_if(unit_price IS NULL OR unit_price <= 0) AS BIGINT) AS price_violations,
       CAST(count_if(discount IS NULL OR discount > 100) AS BIGINT) AS discount_violations,
       CAST(count_if(region = 'UNKNOWN') AS BIGINT) AS unknown_regions,
       count_if(unit_price IS NULL OR unit_price <= 0) = 0 AND count_if(discount IS NULL OR discount > 100) = 0
           AND count_if(region = 'UNKNOWN') = 0 AS passed
FROM clean""")

DEDUPE_ROWS_SQL = "SELECT DISTINCT order_id, product, category, qty, unit_price, discount, region, order_date FROM raw_orders"

FILTER_POSITIVE_QTY_SQL = f"""
SELECT order_id, product, category, {num_sql('qty')} AS qty, unit_price, discount, region, order_date
FROM raw_orders WHERE {num_sql('qty')} > 0"""

COERCE_NUMERIC_SQL = f"""
SELECT DISTINCT 'qty' AS column_name, qty AS raw_text, {num_sql('qty')} AS value FROM raw_orders WHERE qty IS NOT NULL
UNION ALL
SELECT DISTINCT 'discount', discount, {num_sql('discount')} FROM raw_orders WHERE discount IS NOT NULL"""

TITLE_CASE_PRODUCT_SQL = f"SELECT DISTINCT product, {title_sql('product')} AS clean_product FROM raw_orders WHERE product IS NOT NULL"

RECODE_REGION_SQL = """
SELECT DISTINCT region, CASE WHEN region = 'UNKNOWN' THEN 'Other' ELSE region END AS clean_region
FROM raw_orders WHERE region IS NOT NULL"""

PARSE_CURRENCY_SQL = f"SELECT DISTINCT unit_price, {num_sql('unit_price')} AS price FROM raw_orders WHERE unit_price IS NOT NULL"

NULL_INVALID_DISCOUNT_SQL = f"""
SELECT DISTINCT discount, CASE WHEN {num_sql('discount')} <= 100 THEN {num_sql('discount')} END AS discount_value
FROM raw_orders WHERE discount IS NOT NULL"""

CALENDAR_PARTS_SQL = """
SELECT DISTINCT order_date, CAST(month(order_date) AS INTEGER) AS order_month, CAST(hour(order_date) AS INTEGER) AS order_hour,
       CAST(day(order_date) AS INTEGER) AS order_day
FROM raw_orders WHERE order_date IS NOT NULL"""

CONFLICTING_ORDER_IDS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) AS BIGINT) AS total_rows
FROM (SELECT order_id, product, category, qty, unit_price, discount, region, order_date, count(*) AS n
      FROM raw_orders GROUP BY ALL)
GROUP BY order_id HAVING count(*) >= 2"""

IMPUTE_PRICE_BY_PRODUCT_SQL = over_prepared("""
SELECT product, median(unit_price) AS median_price, CAST(count_if(unit_price IS NULL) AS BIGINT) AS missing_prices
FROM prepared WHERE product IS NOT NULL GROUP BY product""")

IMPUTE_PRICE_GLOBAL_SQL = over_prepared("""
, med AS (SELECT product, median(unit_price) AS mp FROM prepared WHERE product IS NOT NULL GROUP BY product),
filled AS (SELECT coalesce(p.unit_price, m.mp) AS price FROM prepared p LEFT JOIN med m ON p.product = m.product)
SELECT median(price) AS global_median, CAST(count_if(price IS NULL) AS BIGINT) AS still_missing FROM filled""")

IMPUTE_DISCOUNT_SQL = over_prepared("""
SELECT product, median(discount) AS median_discount, coalesce(median(discount), 0.0) AS fill_value,
       CAST(count_if(discount IS NULL) AS BIGINT) AS filled_rows
FROM prepared WHERE product IS NOT NULL GROUP BY product""")

_KEPT = f"(SELECT * FROM (SELECT DISTINCT * FROM raw_orders) WHERE {num_sql('qty')} > 0)"
CLEANING_AUDIT_SQL = over_prepared(f"""
, kept AS {_KEPT}
SELECT 'duplicates_removed' AS metric, CAST((SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS BIGINT) AS value
UNION ALL SELECT 'bad_qty_removed', CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) - (SELECT count(*) FROM kept) AS BIGINT)
UNION ALL SELECT 'products_before', CAST((SELECT count(DISTINCT product) + coalesce(max(CAST(product IS NULL AS INTEGER)), 0) FROM kept) AS BIGINT)
UNION ALL SELECT 'products_after', CAST((SELECT count(DISTINCT product) + coalesce(max(CAST(product IS NULL AS INTEGER)), 0) FROM prepared) AS BIGINT)
UNION ALL SELECT 'unknown_regions', CAST((SELECT count_if(region = 'UNKNOWN') FROM kept) AS BIGINT)
UNION ALL SELECT 'missing_prices', CAST((SELECT count_if(unit_price IS NULL) FROM prepared) AS BIGINT)
UNION ALL SELECT 'invalid_discounts', CAST((SELECT count_if({num_sql('discount')} > 100) FROM kept) AS BIGINT)
UNION ALL SELECT 'fraud_count', CAST((SELECT count_if(is_fraud) FROM ({CLEAN_ORDERS_SQL})) AS BIGINT)""")

RESTOCK_SCORES_BODY = """
SELECT product, sum(qty) AS total_qty, avg(unit_price) AS mean_unit_price,
       CASE WHEN avg(unit_price) = 0 THEN NULL ELSE round_even(sum(qty) / avg(unit_price) * 1000000.0, 0) / 1000000.0 END AS restock_score
FROM clean WHERE product IS NOT NULL GROUP BY product"""
RESTOCK_SCORES_SQL = over_clean(RESTOCK_SCORES_BODY)

INVENTORY_PRIORITY_BODY = f"""
SELECT CAST(row_number() OVER (ORDER BY restock_score ASC NULLS LAST, product ASC) AS INTEGER) AS rank, product, restock_score
FROM ({RESTOCK_SCORES_BODY})"""
INVENTORY_PRIORITY_SQL = over_clean(INVENTORY_PRIORITY_BODY)
NEXT_TO_RESTOCK_SQL = over_clean(f"SELECT * FROM ({INVENTORY_PRIORITY_BODY}) WHERE rank <= 1")


def _sums(key: str) -> str:
    return f"(SELECT {key}, sum(CAST(revenue AS DECIMAL(18,2))) AS rev FROM clean WHERE {key} IS NOT NULL GROUP BY {key})"


PRODUCT_EXTREMES_BODY = f"""
, s AS {_sums('product')}
SELECT (SELECT product FROM s ORDER BY rev DESC, product LIMIT 1) AS top_product,
       (SELECT CAST(max(rev) AS DOUBLE) FROM s) AS top_revenue,
       (SELECT product FROM s ORDER BY rev ASC, product LIMIT 1) AS bottom_product,
       (SELECT CAST(min(rev) AS DOUBLE) FROM s) AS bottom_revenue
WHERE (SELECT count(*) FROM s) > 0"""
PRODUCT_EXTREMES_SQL = over_clean(PRODUCT_EXTREMES_BODY)

REGION_EXTREMES_BODY = f"""
, s AS {_sums('region')}, t AS (SELECT coalesce(CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total FROM clean)
SELECT (SELECT region FROM s ORDER BY rev DESC, region LIMIT 1) AS top_region,
       CASE WHEN (SELECT total FROM t) > 0 THEN (SELECT CAST(max(rev) AS DOUBLE) FROM s) / (SELECT total FROM t) * 100.0 ELSE 0.0 END AS top_share_pct,
       (SELECT region FROM s ORDER BY rev ASC, region LIMIT 1) AS bottom_region
WHERE (SELECT count(*) FROM s) > 0"""
REGION_EXTREMES_SQL = over_clean(REGION_EXTREMES_BODY)

TOP_FRAUD_REGION_BODY = """
SELECT region, CAST(count(*) AS BIGINT) AS fraud_count FROM clean WHERE is_fraud AND region IS NOT NULL
GROUP BY region ORDER BY count(*) DESC, region LIMIT 1"""
TOP_FRAUD_REGION_SQL = over_clean(TOP_FRAUD_REGION_BODY)

PEAK_HOUR_BODY = f"""
SELECT order_hour AS peak_hour, CAST(rev AS DOUBLE) AS revenue FROM {_sums('order_hour')} ORDER BY rev DESC, order_hour LIMIT 1"""
PEAK_HOUR_SQL = over_clean(PEAK_HOUR_BODY)

BEST_MONTH_BODY = f"""
SELECT order_month AS best_month, monthname(make_date(2000, order_month, 1)) AS month_name, CAST(rev AS DOUBLE) AS revenue
FROM {_sums('order_month')} ORDER BY rev DESC, order_month LIMIT 1"""
BEST_MONTH_SQL = over_clean(BEST_MONTH_BODY)

MOST_DISCOUNTED_PRODUCT_BODY = """
SELECT product, avg(discount) AS mean_discount FROM clean WHERE product IS NOT NULL
GROUP BY product ORDER BY avg(discount) DESC, product LIMIT 1"""
MOST_DISCOUNTED_PRODUCT_SQL = over_clean(MOST_DISCOUNTED_PRODUCT_BODY)

TOP_PRODUCT_PER_REGION_BODY = """
SELECT region, product AS top_product, CAST(rev AS DOUBLE) AS revenue FROM (
  SELECT region, product, sum(CAST(revenue AS DECIMAL(18,2))) AS rev,
         row_number() OVER (PARTITION BY region ORDER BY sum(CAST(revenue AS DECIMAL(18,2))) DESC, product) AS rn
  FROM clean WHERE region IS NOT NULL AND product IS NOT NULL GROUP BY region, product) WHERE rn = 1"""
TOP_PRODUCT_PER_REGION_SQL = over_clean(TOP_PRODUCT_PER_REGION_BODY)

MONTHLY_PIVOT_BODY = f"""
, rows_ AS (SELECT * FROM clean WHERE product IS NOT NULL),
sums AS (SELECT order_month, product, {MONEY} AS revenue FROM rows_ GROUP BY 1, 2)
SELECT m.order_month, p.product, coalesce(s.revenue, 0.0) AS revenue
FROM (SELECT DISTINCT order_month FROM rows_) m CROSS JOIN (SELECT DISTINCT product FROM rows_) p
LEFT JOIN sums s ON s.order_month = m.order_month AND s.product = p.product"""
MONTHLY_PIVOT_SQL = over_clean(MONTHLY_PIVOT_BODY)

HEATMAP_PIVOT_CTES = f"""
, rows_ AS (SELECT *, {HOUR_BIN} AS hour_bin FROM clean WHERE product IS NOT NULL),
means AS (SELECT product, hour_bin, {MONEY} / count(*) AS revenue FROM rows_ GROUP BY 1, 2),
bins AS (SELECT * FROM (VALUES ('0–8', 1), ('9–16', 2), ('17–23', 3)) b(hour_bin, bin_order)),
cells AS (
SELECT p.product, b.hour_bin, b.bin_order, coalesce(m.revenue, 0.0) AS revenue
FROM (SELECT DISTINCT product FROM rows_) p CROSS JOIN bins b
LEFT JOIN means m ON m.product = p.product AND m.hour_bin = b.hour_bin)"""
HEATMAP_PIVOT_SQL = over_clean(HEATMAP_PIVOT_CTES + " SELECT * FROM cells")

HEATMAP_HOT_CELLS_SQL = over_clean(f"""
{HEATMAP_PIVOT_CTES}
SELECT product, hour_bin, revenue, coalesce(revenue > 0.6 * (SELECT max(revenue) FROM cells), false) AS hot,
       printf('₹%.1fK', round_even(revenue / 1000.0 * 10.0, 0) / 10.0) AS label
FROM cells""")

REGION_BOX_STATS_BODY = """
, q AS (SELECT region, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median,
               quantile_cont(revenue, 0.75) AS q3 FROM clean WHERE region IS NOT NULL GROUP BY region),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.region, CAST(count(*) AS BIGINT) AS n, any_value(f.q1) AS q1, any_value(f.median) AS median, any_value(f.q3) AS q3,
       least(min(c.revenue) FILTER (WHERE c.revenue >= f.lo), any_value(f.q1)) AS whisker_low,
       greatest(max(c.revenue) FILTER (WHERE c.revenue <= f.hi), any_value(f.q3)) AS whisker_high,
       CAST(count_if(c.revenue < f.lo OR c.revenue > f.hi) AS BIGINT) AS outliers
FROM clean c JOIN f ON c.region = f.region GROUP BY f.region"""
REGION_BOX_STATS_SQL = over_clean(REGION_BOX_STATS_BODY)

REGION_TIERS_BODY = f"""
, totals AS (SELECT region, {MONEY} AS total_revenue FROM clean WHERE region IS NOT NULL GROUP BY region),
q AS (SELECT quantile_cont(total_revenue, 0.25) AS q25, quantile_cont(total_revenue, 0.75) AS q75 FROM totals)
SELECT region, total_revenue,
       CASE WHEN total_revenue <= q25 THEN 'green' WHEN total_revenue >= q75 THEN 'red' ELSE 'orange' END AS tier
FROM totals, q"""
REGION_REVENUE_TIERS_SQL = over_clean(REGION_TIERS_BODY)

REGION_FRAUD_POINTS_SQL = over_clean("""
, pos AS (SELECT region, CAST(row_number() OVER (ORDER BY region) AS INTEGER) AS position
          FROM (SELECT DISTINCT region FROM clean WHERE region IS NOT NULL))
SELECT c.order_id, c.region, p.position, c.revenue FROM clean c JOIN pos p ON c.region = p.region WHERE c.is_fraud""")

REGION_PROFILE_BODY = f"""
, stats AS (SELECT region, {MONEY} AS total_revenue, CAST(count_if(is_fraud) AS BIGINT) AS fraud_count
            FROM clean WHERE region IS NOT NULL GROUP BY region),
top AS ({TOP_PRODUCT_PER_REGION_BODY})
SELECT s.region, s.total_revenue, s.fraud_count, t.top_product FROM stats s LEFT JOIN top t ON s.region = t.region"""
REGION_PROFILE_SQL = over_clean(REGION_PROFILE_BODY)

ATTACH_COORDINATES_BODY = f"""
SELECT r.region, coalesce(c.lat, {MAP_CENTER_LAT}) AS lat, coalesce(c.lon, {MAP_CENTER_LON}) AS lon, c.lat IS NOT NULL AS found
FROM (SELECT DISTINCT region FROM clean WHERE region IS NOT NULL) r LEFT JOIN region_coords c ON r.region = c.region"""
ATTACH_COORDINATES_SQL = over_clean(ATTACH_COORDINATES_BODY)

REGION_MARKERS_BODY = f"""
{REGION_PROFILE_BODY.replace('SELECT s.region, s.total_revenue', ', prof AS (SELECT s.region, s.total_revenue', 1)}),
tiers AS ({REGION_TIERS_BODY.replace(', totals AS', 'WITH totals AS', 1)}),
loc AS ({ATTACH_COORDINATES_BODY})
SELECT p.region, l.lat, l.lon, p.total_revenue, p.top_product, p.fraud_count, t.tier,
       greatest(p.total_revenue / 500000.0, 5.0) AS radius,
       '<b>' || p.region || '</b><br>Total Revenue: ₹' || format('{{:,.0f}}', round_even(p.total_revenue, 0))
       || '<br>Top Product: ' || coalesce(p.top_product, 'nan') || '<br>Fraud Orders: ' || CAST(p.fraud_count AS VARCHAR) AS label
FROM prof p LEFT JOIN tiers t ON p.region = t.region LEFT JOIN loc l ON p.region = l.region"""
REGION_MARKERS_SQL = over_clean(REGION_MARKERS_BODY)


def _u(salt: str) -> str:
    return f"(CAST(('0x' || substr(md5(c.order_id || ':{salt}'), 1, 8)) AS BIGINT) / 4294967296.0)"


ORDER_POINTS_BODY = f"""
SELECT c.order_id, c.region,
       coalesce(k.lat, {MAP_CENTER_LAT}) + (2.0 * {_u('lat')} - 1.0) * 1.0 AS lat,
       coalesce(k.lon, {MAP_CENTER_LON}) + (2.0 * {_u('lon')} - 1.0) * 1.0 AS lon,
       CASE WHEN c.is_fraud THEN 'red' ELSE 'blue' END AS color,
       'Order: ' || c.order_id || ' | ₹' || format('{{:,.0f}}', round_even(c.revenue, 0)) AS label
FROM clean c LEFT JOIN region_coords k ON c.region = k.region"""
ORDER_POINTS_SQL = over_clean(ORDER_POINTS_BODY)

ORDER_CLUSTERS_SQL = over_clean(f"""
, pts AS ({ORDER_POINTS_BODY})
SELECT CAST(floor(lat / 1.0) AS BIGINT) AS cell_lat, CAST(floor(lon / 1.0) AS BIGINT) AS cell_lon,
       CAST(count(*) AS BIGINT) AS points, CAST(count_if(color = 'red') AS BIGINT) AS fraud_points,
       avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM pts GROUP BY 1, 2""")


def _bucket(salt: str, buckets: int) -> str:
    return f"(CAST(('0x' || substr(md5(order_id || ':{salt}'), 1, 8)) AS BIGINT) % {buckets})"


INJECT_NOISE_SQL = f"""
SELECT order_id,
       CASE WHEN b BETWEEN 32 AND 41 THEN upper(product) ELSE product END AS product,
       category,
       CASE WHEN b BETWEEN 22 AND 31 THEN '0' ELSE qty END AS qty,
       CASE WHEN b BETWEEN 0 AND 11 THEN NULL
            WHEN b BETWEEN 12 AND 21 THEN CASE WHEN {num_sql('unit_price')} IS NOT NULL THEN printf('₹%.2f', {num_sql('unit_price')}) ELSE '₹' || unit_price END
            ELSE unit_price END AS unit_price,
       CASE WHEN b BETWEEN 42 AND 49 THEN '150' ELSE discount END AS discount,
       CASE WHEN b BETWEEN 50 AND 54 THEN 'UNKNOWN' ELSE region END AS region,
       order_date
FROM (SELECT *, {_bucket('noise', 600)} AS b FROM raw_orders)"""

INJECT_DUPLICATES_SQL = f"""
SELECT order_id, product, category, qty, unit_price, discount, region, order_date FROM raw_orders
UNION ALL
SELECT order_id, product, category, qty, unit_price, discount, region, order_date FROM raw_orders WHERE {_bucket('dup', 60)} = 0"""

_REQUIRED = "('order_id'), ('product'), ('category'), ('qty'), ('unit_price'), ('discount'), ('region'), ('order_date')"
LOAD_ORDERS_SQL = f"""
SELECT s.source, r.c AS missing_column
FROM (VALUES ('raw_orders'), ('legacy_orders')) s(source), (VALUES {_REQUIRED}) r(c)
WHERE r.c NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = s.source)"""

# Feed queries: the cleaning over the feed's eight order columns.
FEED_ORDERS = "(SELECT order_id, product, category, qty, unit_price, discount, region, order_date FROM order_feed)"

FEED_DEDUPE_SQL = """
SELECT order_id, product, category, qty, unit_price, discount, region, order_date,
       min(feed_offset) AS first_offset, arg_min(ingested_at, feed_offset) AS first_ingested_at,
       CAST(count(*) AS BIGINT) AS deliveries
FROM order_feed GROUP BY order_id, product, category, qty, unit_price, discount, region, order_date"""

FEED_CLEAN_ORDERS_SQL = clean_sql(FEED_ORDERS)
FEED_PRODUCT_SUMMARY_SQL = over_clean(PRODUCT_SUMMARY_BODY, FEED_ORDERS)
FEED_HOURLY_REVENUE_SQL = over_clean(
    f"""
SELECT date_trunc('hour', order_date) AS window_start, date_trunc('hour', order_date) + INTERVAL 1 HOUR AS window_end,
       product, {MONEY} AS revenue, CAST(count(*) AS BIGINT) AS order_count, CAST(count_if(is_fraud) AS BIGINT) AS fraud_count
FROM clean WHERE product IS NOT NULL GROUP BY 1, 2, 3""",
    FEED_ORDERS,
)


def _sentences(parts: list[str]) -> str:
    rows = " UNION ALL ".join(f"SELECT {i + 1} AS position, {p} AS sentence" for i, p in enumerate(parts))
    return rows


INSIGHTS_SQL = over_clean(f"""
, pe AS (WITH s AS {_sums('product')} SELECT (SELECT product FROM s ORDER BY rev DESC, product LIMIT 1) AS top_product),
s2 AS {_sums('region')},
tot AS (SELECT coalesce(CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total FROM clean),
re AS (SELECT (SELECT region FROM s2 ORDER BY rev DESC, region LIMIT 1) AS top_region,
              CASE WHEN (SELECT total FROM tot) > 0 THEN (SELECT CAST(max(rev) AS DOUBLE) FROM s2) / (SELECT total FROM tot) * 100.0 ELSE 0.0 END AS pct),
fr AS ({TOP_FRAUD_REGION_BODY}),
ph AS ({PEAK_HOUR_BODY}),
bm AS ({BEST_MONTH_BODY})
{_sentences([
    "(SELECT top_product FROM pe) || ' generated the highest revenue.'",
    "(SELECT top_region FROM re) || ' region contributed ' || CAST(CAST(round_even((SELECT pct FROM re), 0) AS BIGINT) AS VARCHAR) || '% of total sales.'",
    "coalesce('Most fraud occurred in ' || (SELECT region FROM fr) || ' region.', 'No fraudulent transactions were detected.')",
    "printf('Peak shopping hour was %02d:00.', (SELECT peak_hour FROM ph))",
    "(SELECT month_name FROM bm) || ' recorded the highest monthly revenue.'",
])}""")

RECOMMENDATIONS_SQL = over_clean(f"""
, s AS {_sums('product')}, s2 AS {_sums('region')},
fr AS ({TOP_FRAUD_REGION_BODY}),
md AS ({MOST_DISCOUNTED_PRODUCT_BODY})
{_sentences([
    "coalesce('Investigate fraudulent transactions in ' || (SELECT region FROM fr) || '.', 'Continue regular fraud audit schedules.')",
    "'Boost marketing for ' || (SELECT product FROM s ORDER BY rev ASC, product LIMIT 1) || '.'",
    "'Increase inventory for ' || (SELECT product FROM s ORDER BY rev DESC, product LIMIT 1) || '.'",
    "'Reduce discounts on ' || (SELECT CASE WHEN ends_with(product, 's') THEN product ELSE product || 's' END FROM md) || '.'",
    "'Run promotions in ' || (SELECT region FROM s2 ORDER BY rev ASC, region LIMIT 1) || '.'",
])}""")


def _count(sql: str) -> str:
    return f"(SELECT CAST(count(*) AS BIGINT) FROM ({sql}))"


_SECTION_BODIES = {
    "meta": OVERVIEW_BODY,
    "product_summary": PRODUCT_SUMMARY_BODY,
    "region_summary": REGION_SUMMARY_BODY,
    "monthly_revenue": MONTHLY_REVENUE_BODY,
    "daily_revenue": DAILY_REVENUE_BODY,
    "heatmap": HOUR_HEATMAP_BODY,
    "fraud_orders": FRAUD_ORDERS_BODY,
    "inventory_priority": INVENTORY_PRIORITY_BODY,
    "orders": ORDERS_EXPORT_BODY,
}

DASHBOARD_REPORT_EXPORT_SQL = over_clean(
    " UNION ALL ".join(
        f"SELECT '{name}' AS section, {_count(body)} AS row_count" for name, body in _SECTION_BODIES.items()
    )
    + " UNION ALL SELECT 'ai_insights', CAST(1 AS BIGINT)"
)

CATEGORY_SUMMARY_SQL = over_clean(f"""
SELECT category, {r2(MONEY)} AS total_revenue, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count_if(is_fraud) AS BIGINT) AS fraud_count,
       round_even(count_if(is_fraud) / count(*) * 10000.0, 0) / 10000.0 AS fraud_share
FROM clean WHERE category IS NOT NULL GROUP BY category""")

_DELAY = "date_diff('second', order_date, ingested_at)"
_BUCKET = (
    f"CASE WHEN {_DELAY} < 0 THEN 'before order time' WHEN {_DELAY} < 3600 THEN 'under 1 hour' "
    f"WHEN {_DELAY} < 86400 THEN '1 to 24 hours' WHEN {_DELAY} < 864000 THEN '1 to 10 days' ELSE 'over 10 days' END"
)
FEED_LATENESS_SQL = f"""
WITH rows_ AS (SELECT *, {_BUCKET} AS bucket FROM order_feed),
firsts AS (SELECT arg_min(bucket, feed_offset) AS bucket FROM rows_
           GROUP BY order_id, product, category, qty, unit_price, discount, region, order_date),
r AS (SELECT bucket, count(*) AS records FROM rows_ GROUP BY bucket),
f AS (SELECT bucket, count(*) AS n FROM firsts GROUP BY bucket)
SELECT r.bucket AS delay_bucket,
       CASE r.bucket WHEN 'before order time' THEN 0 WHEN 'under 1 hour' THEN 1 WHEN '1 to 24 hours' THEN 2
                     WHEN '1 to 10 days' THEN 3 ELSE 4 END AS bucket_order,
       CAST(r.records AS BIGINT) AS records, CAST(coalesce(f.n, 0) AS BIGINT) AS first_deliveries,
       CAST(r.records - coalesce(f.n, 0) AS BIGINT) AS redeliveries
FROM r LEFT JOIN f ON r.bucket = f.bucket"""

SALES_CUBE_SQL = over_clean(f"""
SELECT region, category, product, month, {r2(MONEY)} AS total_revenue, {r2('sum(qty)')} AS total_qty,
       CAST(count(*) AS BIGINT) AS order_count, CAST(count_if(is_fraud) AS BIGINT) AS fraud_count
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM clean)
GROUP BY CUBE (region, category, product, month)
HAVING (grouping(region) = 1 OR region IS NOT NULL) AND (grouping(category) = 1 OR category IS NOT NULL)
   AND (grouping(product) = 1 OR product IS NOT NULL) AND (grouping(month) = 1 OR month IS NOT NULL)""")

REVENUE_GROWTH_SQL = over_clean(f"""
, months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM clean),
sold AS (
    SELECT product, CAST(date_trunc('month', order_date) AS DATE) AS month, {MONEY} AS revenue
    FROM clean WHERE product IS NOT NULL GROUP BY 1, 2),
full_ AS (
    SELECT p.product, m.month, coalesce(s.revenue, 0.0) AS revenue
    FROM (SELECT DISTINCT product FROM sold) p CROSS JOIN months m LEFT JOIN sold s ON s.product = p.product AND s.month = m.month),
lagged AS (
    SELECT *, lag(revenue, 1) OVER w AS previous, lag(revenue, 12) OVER w AS year_ago
    FROM full_ WINDOW w AS (PARTITION BY product ORDER BY month))
SELECT product, month, revenue, previous, (revenue - previous) / nullif(previous, 0.0) * 100,
       year_ago, (revenue - year_ago) / nullif(year_ago, 0.0) * 100
FROM lagged""")

_QTY, _PRICE, _DISCOUNT = num_sql("qty"), num_sql("unit_price"), num_sql("discount")
ORDER_ISSUE_LOG_SQL = f"""
WITH rows_ AS (
    SELECT order_id, product, category, qty, unit_price, discount, region, order_date, CAST(count(*) AS BIGINT) AS copies
    FROM raw_orders GROUP BY ALL),
logged AS (
    SELECT *, list_filter([
        CASE WHEN copies > 1 THEN 'repeated_row' END,
        CASE WHEN coalesce({_QTY} > 0, false) THEN NULL ELSE 'bad_qty' END,
        CASE WHEN {title_sql('product')} <> product THEN 'product_case' END,
        CASE WHEN region = 'UNKNOWN' THEN 'unknown_region' END,
        CASE WHEN {_PRICE} IS NULL THEN 'missing_price' END,
        CASE WHEN {_PRICE} <= 0 THEN 'nonpositive_price' END,
        CASE WHEN {_DISCOUNT} IS NULL THEN 'missing_discount' END,
        CASE WHEN {_DISCOUNT} > 100 THEN 'invalid_discount' END], lambda x: x IS NOT NULL) AS issues
    FROM rows_)
SELECT *, CASE WHEN list_contains(issues, 'bad_qty') THEN 'dropped'
               WHEN list_contains(issues, 'nonpositive_price') THEN 'blocking' ELSE 'repaired' END AS outcome
FROM logged WHERE len(issues) > 0"""

_LEGACY = "(SELECT *, CAST(NULL AS VARCHAR) AS discount FROM legacy_orders)"
LEGACY_CLEAN_ORDERS_SQL = clean_sql(_LEGACY, ", channel")
CHANNEL_SUMMARY_SQL = f"""
SELECT channel, {r2(MONEY)} AS total_revenue, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count_if(is_fraud) AS BIGINT) AS fraud_count
FROM ({LEGACY_CLEAN_ORDERS_SQL}) GROUP BY channel"""

_NINE = "order_id, product, category, qty, unit_price, discount, region, order_date, channel"
_ALL_SOURCES = f"""(
SELECT {_NINE}, ['raw_orders', 'order_feed', 'legacy_orders'][min(rank)] AS source FROM (
    SELECT *, CAST(NULL AS VARCHAR) AS channel, 1 AS rank FROM raw_orders
    UNION ALL BY NAME SELECT * EXCLUDE (feed_offset, ingested_at), CAST(NULL AS VARCHAR) AS channel, 2 AS rank FROM order_feed
    UNION ALL BY NAME SELECT *, CAST(NULL AS VARCHAR) AS discount, 3 AS rank FROM legacy_orders)
GROUP BY {_NINE})"""
ORDER_HISTORY_SQL = f"""
SELECT source, * EXCLUDE (source) FROM ({clean_sql(_ALL_SOURCES, ", channel, source")})"""

ORDER_CLUSTER_LEVELS_SQL = f"""
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(lat * 2 ** zoom / 180) AS BIGINT) AS cell_lat, CAST(floor(lon * 2 ** zoom / 180) AS BIGINT) AS cell_lon,
       CAST(count(*) AS BIGINT) AS points, CAST(count_if(color = 'red') AS BIGINT) AS fraud_points, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM ({ORDER_POINTS_SQL}), range(5, 13) levels(zoom) GROUP BY ALL"""

ORACLE_SQL: dict[str, str] = {
    "sales_cube": SALES_CUBE_SQL,
    "revenue_growth": REVENUE_GROWTH_SQL,
    "order_issue_log": ORDER_ISSUE_LOG_SQL,
    "legacy_clean_orders": LEGACY_CLEAN_ORDERS_SQL,
    "channel_summary": CHANNEL_SUMMARY_SQL,
    "order_history": ORDER_HISTORY_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "product_summary_export": PRODUCT_SUMMARY_SQL,
    "inventory_priority": INVENTORY_PRIORITY_SQL,
    "dashboard_report_export": DASHBOARD_REPORT_EXPORT_SQL,
    "orders_page": ORDERS_PAGE_SQL,
    "read_report_section": PRODUCT_SUMMARY_SQL,
    "load_orders": LOAD_ORDERS_SQL,
    "inject_noise": INJECT_NOISE_SQL,
    "inject_duplicates": INJECT_DUPLICATES_SQL,
    "dedupe_rows": DEDUPE_ROWS_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "filter_positive_qty": FILTER_POSITIVE_QTY_SQL,
    "title_case_product": TITLE_CASE_PRODUCT_SQL,
    "recode_region": RECODE_REGION_SQL,
    "parse_currency": PARSE_CURRENCY_SQL,
    "null_invalid_discount": NULL_INVALID_DISCOUNT_SQL,
    "impute_price_by_product": IMPUTE_PRICE_BY_PRODUCT_SQL,
    "impute_price_global": IMPUTE_PRICE_GLOBAL_SQL,
    "impute_discount": IMPUTE_DISCOUNT_SQL,
    "order_revenue": ORDER_REVENUE_SQL,
    "revenue_stats": REVENUE_STATS_SQL,
    "flag_fraud": FLAG_FRAUD_SQL,
    "calendar_parts": CALENDAR_PARTS_SQL,
    "hour_bins": HOUR_BINS_SQL,
    "fraud_orders": FRAUD_ORDERS_SQL,
    "orders_export": ORDERS_EXPORT_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "quality_checks": QUALITY_CHECKS_SQL,
    "conflicting_order_ids": CONFLICTING_ORDER_IDS_SQL,
    "overview": OVERVIEW_SQL,
    "product_summary": PRODUCT_SUMMARY_SQL,
    "region_summary": REGION_SUMMARY_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "hour_heatmap": HOUR_HEATMAP_SQL,
    "restock_scores": RESTOCK_SCORES_SQL,
    "monthly_pivot": MONTHLY_PIVOT_SQL,
    "heatmap_pivot": HEATMAP_PIVOT_SQL,
    "region_box_stats": REGION_BOX_STATS_SQL,
    "region_revenue_tiers": REGION_REVENUE_TIERS_SQL,
    "top_product_per_region": TOP_PRODUCT_PER_REGION_SQL,
    "heatmap_hot_cells": HEATMAP_HOT_CELLS_SQL,
    "next_to_restock": NEXT_TO_RESTOCK_SQL,
    "product_extremes": PRODUCT_EXTREMES_SQL,
    "region_extremes": REGION_EXTREMES_SQL,
    "top_fraud_region": TOP_FRAUD_REGION_SQL,
    "peak_hour": PEAK_HOUR_SQL,
    "best_month": BEST_MONTH_SQL,
    "most_discounted_product": MOST_DISCOUNTED_PRODUCT_SQL,
    "insights": INSIGHTS_SQL,
    "recommendations": RECOMMENDATIONS_SQL,
    "region_fraud_points": REGION_FRAUD_POINTS_SQL,
    "calendar_revenue": CALENDAR_REVENUE_SQL,
    "calendar_daily_revenue": CALENDAR_DAILY_REVENUE_SQL,
    "region_product_revenue": REGION_PRODUCT_REVENUE_SQL,
    "category_summary": CATEGORY_SUMMARY_SQL,
}
