"""Ready-to-run jobs over a log folder.

Each job takes a ``SparkSession`` and the folder holding the landed logs
and keyed tables (``<name>.parquet``), plus its own parameters, and
returns a DataFrame. The work itself lives in :mod:`adtrail.operators`
and :mod:`adtrail.streaming`; these functions only wire inputs to them.
"""
