"""Named jobs: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder holding the grid tables as ``<name>.parquet``.
"""
