"""Structured Streaming versions of the cleaning and reporting jobs.

Raw records arrive as files in a landing folder. Stateless cleaning appends to a file
sink; stateful results (the customer dimension, per-customer and per-day totals) are
Spark streaming aggregations whose updated rows are written per micro-batch to an
epoch-keyed changelog, so a replayed micro-batch rewrites its own epoch and nothing is
lost or applied twice across stops and restarts.
"""
