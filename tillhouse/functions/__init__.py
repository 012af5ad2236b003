"""Expressions that use only built-in Spark functions, so that rows never leave the JVM.

Catalog views can only be defined in SQL. The cleaning and parsing helpers (``text``, ``scalars``,
``json_values``) therefore take and return SQL strings, which work in both views and ``selectExpr``.
``money`` and ``dates`` work on ``Column`` objects.
"""
