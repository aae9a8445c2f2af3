"""tillroll: retail invoice-line analytics on Spark.

The package turns raw invoice-line extracts into a validated sales fact and a
scored customer table, and answers the business questions a retail analytics
team asks of them (revenue trends, product and market rankings, basket
analysis, RFM segmentation, churn, cohort retention, forecasting and k-means
clustering).  Every operator takes and returns a Spark DataFrame, so each
query is one Catalyst plan that runs unchanged from a laptop to a cluster.
"""

__all__ = ["schema", "session"]
