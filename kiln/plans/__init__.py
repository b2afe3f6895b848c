"""Jobs bound to named input tables.

Every job is a function ``job(spark, root) -> DataFrame`` where ``root`` is the
folder holding the input tables as ``<name>.parquet``.  Jobs that write files
put them in a fresh folder under the session's shared checkpoint folder and
return what they wrote, read back.  Where a job's result can be stated in
plain SQL over the input tables, the module keeps that SQL beside the job as a
``*_SQL`` constant; the tests run it on DuckDB and compare.
"""
