"""Plain-SQL statements (DuckDB dialect) of the queries that have one, by query name.

Each statement reads the raw input tables as views named after them
(``order_lines``, ``customer_updates``, ``product_listings``, ``postal_areas``)
and states what the query of the same name returns; the test suite compares
both.  Queries whose result is an estimate, a sample, or depends on what was
stored before have no statement.
"""

from __future__ import annotations

from salesmart.operators import (baskets, cube, customer360, customers, growth, overview, products, quality, regions,
                                 shipping)
from salesmart.plans import daily_load, dimensions, fact_store, historical_star, model, monthly, warehouse
from salesmart.streaming import jobs as streams

_MODULES = (overview, cube, baskets, growth, regions, products, customers, customer360, quality, shipping, model, warehouse,
            historical_star, daily_load, fact_store, monthly, dimensions, streams)


def statements() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[:-4].lower()] = value
    return out
