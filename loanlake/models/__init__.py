"""Models trained on the loan book.

All work that scales with the number of loans runs in Spark; the driver only handles fixed-size
aggregates. The ``loans`` inputs come from :func:`loanlake.operators.cleaning.kept_rows`.
"""
