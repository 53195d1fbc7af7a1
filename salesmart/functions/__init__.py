"""Column expressions shared by the cleaning rules, builders and reports.

All are built-in Spark SQL expressions and so stay inside whole-stage code
generation; only the name normaliser in `text` runs Python, as an
Arrow-batched pandas UDF.
"""
