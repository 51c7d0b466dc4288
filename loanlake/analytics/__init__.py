"""Loan portfolio reports: risk, exposure, distributions and trends.

Unless documented otherwise, ``loans`` is the output of
:func:`loanlake.operators.cleaning.kept_rows`: valid rows with a risk bucket and no imputed values.
"""
