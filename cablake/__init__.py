"""cablake: a Spark-native taxi-trip lake.

Delivered monthly trip files are loaded into a raw layer with lineage,
cleaned into a typed, deduplicated silver table and summarized into
indicator tables that are exported as CSV for dashboards.
"""

__version__ = "0.1.0"
