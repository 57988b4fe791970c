"""funnelscope: customer-conversion funnel analytics on Apache Spark.

``funnelscope.plans.jobs`` runs each report over a folder of Parquet tables;
the operators in ``funnelscope.operators`` take and return DataFrames.
"""

__version__ = "0.1.0"
