"""cartlens: co-purchase analytics on Spark.

Turns retail order lines into baskets, mines frequent itemsets and scored
association rules, recommends items for whole tables of shoppers and builds
report tables, all as DataFrame jobs that Catalyst plans and Spark runs.
"""

__version__ = "0.1.0"
