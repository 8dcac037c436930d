"""Sales-analytics marts on Apache Spark.

The package turns landed order lines into customer, product and period marts,
scores and quality checks. Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans it and the work
runs on the executors:

* ``salesmarts.functions``: column expressions (money, dates, text parsing).
* ``salesmarts.operators``: staging, marts, rankings, scores and checks.
* ``salesmarts.sources``: reading, landing, appending and publishing tables.
* ``salesmarts.plans``: end-to-end jobs that chain the operators.
* ``salesmarts.streaming``: the same summaries kept current from a stream.
* ``salesmarts.entrypoints``: each job as a function of (spark, data folder).
"""

__version__ = "0.1.0"
