"""meterbook: cloud cost and licence-usage reporting on Spark.

The library turns sharded tenant, licence and device tables, cloud billing
line items, mailed usage-report CSVs and the published report history into
workload scorecards, per-service cost breakdowns and monthly cost-of-goods
ledgers.  Every operator is a function from DataFrames to a DataFrame, so a
whole report is one lazy Spark plan that Catalyst optimises end to end.
"""

__version__ = "0.1.0"
