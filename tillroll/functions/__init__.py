"""Column expressions: rules, scores, dates and special functions.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""
