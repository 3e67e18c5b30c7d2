"""Expected-result SQL (DuckDB dialect) for the cleaning, used to test the Spark job.

``CLEAN_ORDERS_SQL`` states the cleaning over a table named ``raw_orders``
as one self-contained query.  Other expected-result queries wrap it as a ``clean``
common table expression with :func:`over_clean`.
"""

# Outer white space, then the plain-number pattern of the cleaning.
_STRIP = r"regexp_replace(replace(CAST({c} AS VARCHAR), '₹', ''), '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g')"
_NUM = (
    "CASE WHEN regexp_matches(" + _STRIP + r", '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') "
    "THEN TRY_CAST(" + _STRIP + " AS DOUBLE) END"
)
_TITLE = (
    "CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
    r"regexp_extract_all({c}, '\p{{L}}+|\P{{L}}+'), lambda x: upper(x[1]) || lower(x[2:])), '') END"
)


def num_sql(column: str) -> str:
    return _NUM.format(c=column)


def title_sql(column: str) -> str:
    return _TITLE.format(c=column)


def prepared_sql(source: str = "raw_orders", extras: str = "") -> str:
    """Cleaning steps 1-5 over ``source`` (discounts above 100 already nulled).

    ``extras`` are further columns to keep, each after a comma.
    """
    return f"""
WITH deduped AS (SELECT DISTINCT order_id, product, category, qty, unit_price, discount, region, order_date{extras} FROM {source}),
parsed AS (
    SELECT order_id, {title_sql('product')} AS product, category,
           {num_sql('qty')} AS qty, {num_sql('unit_price')} AS unit_price,
           {num_sql('discount')} AS discount_raw,
           CASE WHEN region = 'UNKNOWN' THEN 'Other' ELSE region END AS region,
           order_date{extras}
    FROM deduped)
SELECT order_id, product, category, qty, unit_price,
       CASE WHEN discount_raw <= 100 THEN discount_raw END AS discount, region, order_date{extras}
FROM parsed WHERE qty > 0
"""


def clean_sql(source: str = "raw_orders", extras: str = "") -> str:
    """The whole cleaning over ``source``, one row per clean order."""
    return f"""
WITH prepared AS ({prepared_sql(source, extras)}),
medians AS (
    SELECT product, median(unit_price) AS mp, median(discount) AS md
    FROM prepared WHERE product IS NOT NULL GROUP BY product),
filled AS (
    SELECT p.order_id, p.product, p.category, p.qty,
           coalesce(p.unit_price, m.mp) AS price1,
           coalesce(p.discount, m.md, 0.0) AS discount,
           p.region, p.order_date{extras}
    FROM prepared p LEFT JOIN medians m ON p.product = m.product),
gm AS (SELECT median(price1) AS g FROM filled),
priced AS (
    SELECT f.order_id, f.product, f.category, f.qty, coalesce(f.price1, gm.g) AS unit_price,
           f.discount, f.region, f.order_date{extras}
    FROM filled f, gm),
rev AS (
    SELECT *, round_even(((qty * unit_price) * (1.0 - discount / 100.0)) * 100.0, 0) / 100.0 AS revenue
    FROM priced),
st AS (SELECT avg(revenue) + 3.0 * stddev_samp(revenue) AS threshold FROM rev)
SELECT order_id, product, category, qty, unit_price, discount, region, order_date{extras}, revenue,
       coalesce(revenue > st.threshold, false) AS is_fraud,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(hour(order_date) AS INTEGER) AS order_hour
FROM rev, st
"""


PREPARED_ORDERS_SQL = prepared_sql()
CLEAN_ORDERS_SQL = clean_sql()


def over_clean(select_sql: str, source: str = "raw_orders") -> str:
    """An expected-result query over the clean orders, exposed as table ``clean``."""
    return f"WITH clean AS ({clean_sql(source)}) {select_sql}"


def over_prepared(select_sql: str, source: str = "raw_orders") -> str:
    """An expected-result query over the rows of cleaning steps 1-5, as table ``prepared``."""
    return f"WITH prepared AS ({prepared_sql(source)}) {select_sql}"
