"""clvforge: customer and order data cleaning, auditing and lifetime-value reporting on Spark.

The library turns raw landed customer, order and exchange-rate tables into a clean
customer dimension and a US-dollar order fact, audits the raw data for quality problems,
and reports customer lifetime value. Every job is a Spark DataFrame plan, so the same
code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
