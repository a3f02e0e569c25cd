"""DuckDB SQL equivalents of the queries in `comove.queries.pricing`. Money uses integer micros for exact rounding."""

from __future__ import annotations


def to_micros_sql(value: str) -> str:
    return f"CAST(CAST({value} AS DECIMAL(30,6)) * 1000000 AS HUGEINT)"


def divide_money_sql(numerator: str, denominator: str) -> str:
    """Build SQL that rounds a quotient in micros half away from zero and converts it to decimal; null on overflow."""
    micros = f"sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator}))"
    return f"TRY_CAST(CAST(TRY_CAST({micros} AS DECIMAL(18,0)) AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(18,6))"


MEAN_PRICE = divide_money_sql(f"sum({to_micros_sql('price_per_gallon')})", "count(*)")

_PRICE_PER_GALLON = divide_money_sql(
    f"{to_micros_sql('ext_price')} * 1000000000000",
    f"{to_micros_sql('qty')} * {to_micros_sql('gallons')}",
)

SHIPPED_LINES = """
SELECT l.*, h.doc_date, h.posted_at, last_day(h.doc_date) AS month_end
FROM invoice_lines l JOIN invoice_headers h USING (doc_type, doc_no)
WHERE doc_type = 3 AND qty > 0 AND doc_date >= DATE '2015-01-01'
"""

LINES_WITH_PRICES = f"""
SELECT *,
       {divide_money_sql(f"{to_micros_sql('ext_price')} * 1000000", to_micros_sql("qty"))} AS price_per_uom,
       {_PRICE_PER_GALLON} AS price_per_gallon
FROM (
    SELECT *,
           CASE WHEN contains(uom, '250') THEN 250 WHEN contains(uom, '180') THEN 180
                WHEN contains(uom, '55') THEN 55 WHEN contains(uom, '5') THEN 5
                WHEN ends_with(item, '02') THEN 180 WHEN ends_with(item, '250') THEN 250 END AS gallons
    FROM ({SHIPPED_LINES})
)
"""

PRICED_LINES = f"""
SELECT line_id, item, site, uom, doc_date, month_end, unit_price, gallons, price_per_uom, price_per_gallon
FROM ({LINES_WITH_PRICES})
"""

MONTHLY_PRICES_WITH_COUNTS = f"""
SELECT month_end AS date, item AS symbol, {MEAN_PRICE} AS price, count(*) AS line_count
FROM ({LINES_WITH_PRICES}) WHERE price_per_gallon IS NOT NULL GROUP BY month_end, item
"""

MONTHLY_PRICES = f"SELECT date, symbol, price FROM ({MONTHLY_PRICES_WITH_COUNTS})"

CUSTOM_UNIT_PRICES = f"""
WITH ruled AS (
    SELECT l.line_id, l.item, l.month_end, l.qty, l.ext_price, arg_min(r.gallons, r.rule_id) AS gallons
    FROM ({SHIPPED_LINES}) l
    JOIN unit_rules r
      ON r.needle <> '' AND r.gallons > 0
     AND (r.rule_kind = 'uom_contains' AND contains(l.uom, r.needle)
          OR r.rule_kind = 'item_ends' AND ends_with(l.item, r.needle))
    GROUP BY ALL
)
SELECT month_end AS date, item AS symbol, {MEAN_PRICE} AS price, count(*) AS line_count
FROM (SELECT *, {_PRICE_PER_GALLON} AS price_per_gallon FROM ruled)
WHERE price_per_gallon IS NOT NULL GROUP BY month_end, item
"""

SITE_PRICES = f"""
SELECT month_end AS date, item AS symbol, coalesce(site, '') AS site, count(*) AS line_count, {MEAN_PRICE} AS price,
       sum(ext_price)::DOUBLE / sum(qty::DOUBLE * gallons) AS weighted_price,
       avg(unit_price::DOUBLE / gallons) AS list_price
FROM ({LINES_WITH_PRICES}) WHERE price_per_gallon IS NOT NULL GROUP BY 1, 2, 3
"""

LINE_OUTCOMES = f"""
SELECT l.item,
       CASE WHEN h.doc_no IS NULL THEN 'no_header'
            WHEN l.doc_type <> 3 THEN 'not_invoice'
            WHEN coalesce(l.qty, 0) <= 0 THEN 'not_shipped'
            WHEN h.doc_date IS NULL THEN 'no_date'
            WHEN h.doc_date < DATE '2015-01-01' THEN 'before_cutoff'
            WHEN p.gallons IS NULL THEN 'unmapped_unit'
            WHEN p.price_per_gallon IS NULL THEN 'no_price'
            ELSE 'priced' END AS outcome,
       count(*) AS line_count, sum(coalesce(l.ext_price, 0)) AS revenue
FROM invoice_lines l
LEFT JOIN invoice_headers h ON h.doc_type = l.doc_type AND h.doc_no = l.doc_no
LEFT JOIN ({PRICED_LINES}) p ON p.line_id = l.line_id
GROUP BY 1, 2
"""

HISTORY_WATERMARK = "(SELECT max(price_date) FROM price_history)"

STORED_PRICES = """
SELECT price_date AS date, symbol, price FROM price_history
WHERE price_date IS NOT NULL AND symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY price_date, symbol ORDER BY seq) = 1
"""

RESTATED_HISTORY = f"""
WITH recomputed AS (
    SELECT * FROM ({MONTHLY_PRICES})
    WHERE {HISTORY_WATERMARK} IS NULL OR date >= date_trunc('month', {HISTORY_WATERMARK}) - INTERVAL 2 MONTH
)
SELECT date, symbol, coalesce(r.price, s.price) AS price, s.price AS old_price,
       CASE WHEN s.date IS NULL THEN 'inserted'
            WHEN r.price IS NOT NULL AND r.price IS DISTINCT FROM s.price THEN 'updated'
            ELSE 'kept' END AS action
FROM ({STORED_PRICES}) s FULL JOIN recomputed r USING (date, symbol)
"""

HISTORY_AUDIT = f"""
SELECT date, symbol, s.price AS stored_price, i.price AS invoice_price,
       (i.price::DECIMAL(19,6) - s.price)::DECIMAL(19,6) AS difference,
       CASE WHEN s.date IS NULL THEN 'missing' WHEN i.date IS NULL THEN 'unbacked'
            WHEN i.price = s.price THEN 'same' ELSE 'changed' END AS status
FROM ({STORED_PRICES}) s
FULL JOIN (SELECT * FROM ({MONTHLY_PRICES}) WHERE date <= {HISTORY_WATERMARK}) i USING (date, symbol)
"""
