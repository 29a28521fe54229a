"""General ``DataFrame -> DataFrame`` warehouse operators.

Nothing here knows about the retail tables: column names, thresholds and
dates are arguments. ``baobab.plans`` binds them to the store's extracts.
"""
