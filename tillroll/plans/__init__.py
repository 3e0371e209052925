"""Jobs: each reads the source tables from a data folder and returns a DataFrame.

Every job here takes ``(spark, data_dir)``; the chain of stages it needs is
built lazily from the invoice lines, so Catalyst sees the whole plan.
"""
