"""Scalar and aggregate expression builders that use only Spark's built-in functions.

Each takes column names or SQL expressions and returns a SQL expression for `selectExpr`, `where`,
`expr` or a SQL statement. They are composable, and a wide projection needs only one JVM call.
"""
