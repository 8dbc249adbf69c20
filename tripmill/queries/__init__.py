"""Jobs and reports, each exposed as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` is a directory of input tables; see `dataset.Dataset`. Each call is self-contained:
reports clean the raw rows within their own query plan, and jobs that write output use a new
`Workspace`. To load once and query repeatedly, use a persistent lake and warehouse instead.
"""
