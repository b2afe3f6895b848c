"""kiln: DataFrame-in, DataFrame-out data jobs on Apache Spark.

Subpackages:

- ``functions``: column expressions (tokenizers, parsers, text helpers).
- ``operators``: relational, text, matrix, graph, versioning and model operators.
- ``sources``: file, warehouse-table and JDBC readers and writers.
- ``streaming``: Structured Streaming jobs with per-batch semantics.
- ``plans``: ready-made jobs bound to named input tables, each a function
  of ``(spark, root)`` where ``root`` is the folder holding the tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
