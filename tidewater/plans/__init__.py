"""Jobs: each reads the raw tables from a folder, runs one pipeline and returns a DataFrame.

Every job has the signature ``job(spark, folder, **parameters)``. Jobs that write outputs
stage them under the cluster's shared checkpoint folder and return what they read back.
Where a result can be stated in plain SQL, the module keeps that SQL beside the job as a
``*_SQL`` constant, which the tests run on DuckDB as an independent check.
"""
