"""loomnet: train, apply and evaluate neural-network classifiers on Spark DataFrames.

Sub-packages:

* ``sources``   - reading CSV line tables, model tables, writing reports and history.
* ``functions`` - column expressions (one-hot, image/sequence views, arg-max) and the
                  NumPy layer kernels that run inside Spark tasks.
* ``operators`` - table operators: scoring, metrics, batching, history analytics,
                  model checks and data-quality reports.
* ``plans``     - end-to-end jobs: distributed training by parameter averaging,
                  evaluation, and the named jobs built from the operators.
* ``streaming`` - Structured Streaming versions of ingest, scoring and monitoring.
"""

__version__ = "0.1.0"
