"""Spark SQL expressions for parsing raw values, masking PII and computing exact ratios.

The functions return SQL strings for ``selectExpr``, ``where`` and ``F.expr``. Strings compose into
rules that can be stored and printed, and are sent to the JVM in a single call, which matters when
a plan has several expressions for every column of every table.
"""
