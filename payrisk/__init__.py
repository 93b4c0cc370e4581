"""payrisk: fraud-risk scoring of person-to-person transfer logs on Apache Spark.

The package turns a transfer log and a card ledger into time splits, profiles,
past-only features, a class-balanced logistic model, exact precision-recall and
ROC curves and threshold reports.  Every operator is a function from Spark
DataFrames to Spark DataFrames, so the work runs on the cluster; only small
results (class counts, coefficients, bucket boundaries, metric rows) ever reach
the Spark driver.
"""

__all__ = ["config"]
