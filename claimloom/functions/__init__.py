"""Scalar expression builders.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where``
and ``F.expr``. This sends a whole expression to the JVM in one call, whereas the ``Column`` API
would need a dozen per operator.
"""
