"""Spark SQL expression builders for periods, time-series windows and number formats.

They take and return SQL strings, so they can be nested and passed to ``selectExpr``, ``expr`` and ``formulas.derive``.
"""
