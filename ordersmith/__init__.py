"""Spark jobs that clean, validate, load and report on an online shop's order data.

The package reads three related feeds (customers, orders, order lines), judges every
row against the target tables' rules, loads new rows insert-only, and publishes
revenue and data-quality reports.  Everything is expressed with DataFrame and Spark
SQL operations so that Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["session", "schema", "functions", "sources", "operators", "plans", "streaming"]
