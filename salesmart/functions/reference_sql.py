"""Building blocks for the plain-SQL statements of the reports (DuckDB dialect).

Each report module carries a ``*_SQL`` constant that states, over the raw
tables registered as views under their own names, what the report returns.
The test suite runs those statements in DuckDB and compares them with the
Spark results.  The helpers here keep the exact rounding rules identical on
both sides: integer division on values scaled to whole ten-thousandths.
"""

from __future__ import annotations

# Current lines: latest delivery per row_id, kept when the order date is a valid M/D/YYYY date.
LINES_CTE = """
_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS _rn
    FROM order_lines
),
_parsed AS (
    SELECT * EXCLUDE (_rn),
           CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS order_dt
    FROM _ranked WHERE _rn = 1
),
lines AS (
    SELECT *, year(order_dt)::BIGINT AS order_year, strftime(order_dt, '%Y-%m') AS order_month
    FROM _parsed WHERE order_dt IS NOT NULL
),
products AS (
    SELECT product_id, max(product_name) AS product_name, max(category) AS category,
           max(sub_category) AS sub_category
    FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
)"""


def with_lines(body: str) -> str:
    """Prefix a statement whose FROM clauses read ``lines`` / ``products`` with their CTEs."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + LINES_CTE.strip() + ",\n" + body[5:]
    return "WITH " + LINES_CTE.strip() + "\n" + body


def r2(x: str) -> str:
    return f"round(({x}), 2)::DECIMAL(38,2)"


def _scaled(x: str) -> str:
    return f"abs(({x}) * 10000)::HUGEINT"


def pct(n: str, d: str) -> str:
    """100 * n / d rounded half away from zero to 2 places; NULL when d is 0 or NULL."""
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
            f"ELSE ((CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END) * "
            f"(({_scaled(n)} * 20000 + {_scaled(d)}) // (2 * {_scaled(d)})))::DECIMAL(38,0) * 0.01 "
            f"END)::DECIMAL(38,2)")


def mean2(s: str, c: str) -> str:
    """Exact mean s / c rounded half away from zero to 2 places; NULL when c is 0."""
    return (f"(CASE WHEN ({c}) = 0 OR ({s}) IS NULL THEN NULL "
            f"ELSE ((CASE WHEN ({s}) < 0 THEN -1 ELSE 1 END) * "
            f"(({_scaled(s)} * 200 + ({c})::HUGEINT * 10000) // (({c})::HUGEINT * 20000)))::DECIMAL(38,0) * 0.01 "
            f"END)::DECIMAL(38,2)")
