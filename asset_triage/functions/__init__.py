"""Scalar expression builders that take and return Spark SQL strings for `selectExpr`, `where` or `expr`.

A SQL string is sent to the JVM in a single call, whereas building the same expression from `Column`
operators takes several calls per operator.
"""
