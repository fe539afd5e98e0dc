"""tillroll: retail invoice-line pipelines on Spark.

Loads invoice lines into an append-only raw table with row-level lineage,
keeps the latest version of each line, cleans and flags it, builds a star
schema of products, customers, order lines and orders, and checks the
result for missing values, duplicate keys and broken references.

Subpackages:

* ``functions`` - column expressions (cleaning, flags, parsing, keys)
* ``operators`` - DataFrame-to-DataFrame building blocks (dedup, ranks, checks)
* ``sources``   - reading and writing tables, landing rows and workbooks
* ``plans``     - the staging and mart models, quality checks, reports, jobs
* ``streaming`` - Structured Streaming versions of ingestion and staging
"""

__version__ = "0.1.0"
