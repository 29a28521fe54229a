"""baobab: a PySpark retail warehouse library.

Dirty operational extracts (customers, products, orders, order lines and
payments, all landed as text) become a typed, tested warehouse: staging
tables, a customer identity map, a star schema with governed metrics,
decision marts and rule-based labels, a Data Vault, type-2 history,
incremental fact loads, a knowledge graph kept as a triple table, and a
data-quality suite.

Everything is expressed with the DataFrame API so Catalyst plans the work
and it scales with the cluster; see ``README.md``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
