"""Spark-native analytics for health-plan member and claim data.

The package builds dashboard marts, SQL reports, data-quality checks, a
30-day readmission model and batch / streaming scoring as DataFrame
transformations.  Sub-packages:

- ``functions``: column expressions (levels, bands, rounding, dates, hashing)
- ``sources``: readers and writers (Parquet, CSV, JSON, JDBC, request bodies)
- ``operators``: DataFrame -> DataFrame building blocks (marts, reports,
  quality checks, features, model, scoring, synthetic tables)
- ``plans``: whole jobs that read a data folder and run the operators
- ``streaming``: Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
