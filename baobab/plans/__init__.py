"""The retail warehouse: the store's extracts bound to the general operators.

Each public function of these modules takes a ``SparkSession`` and the folder
holding the raw extracts (``<folder>/<table>.parquet``) and returns a lazy
DataFrame, so callers can compose, explain or write it.
"""
