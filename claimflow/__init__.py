"""claimflow: Spark-native analytics for an insurer's policyholder, policy and claim data.

The package turns raw policyholder, policy and claim tables (and the claim event feed
and delivered CSV files that update them) into cleaned, enriched tables, a four-table
star schema, fraud-risk scores and business and data-quality reports. Every operator is a
function over Spark DataFrames, so the same code runs on a laptop and on a cluster.

Layout:

* ``claimflow.schemas`` - declared schemas of every raw and published table.
* ``claimflow.sources`` - readers and writers: Parquet tables, CSV files, delivered
  landing lines, JDBC.
* ``claimflow.functions`` - column-level helpers (title-casing, CSV field parsing).
* ``claimflow.operators`` - DataFrame -> DataFrame building blocks (cleaning, features,
  risk scoring, star schema, reports, quality checks, merges, sketches, models).
* ``claimflow.plans`` - whole jobs of ``(spark, base_dir)`` that read the tables under
  ``base_dir`` and return a result DataFrame.
* ``claimflow.streaming`` - Structured Streaming jobs over the claim event feed and
  landing folders.
"""

__all__ = ["schemas"]
