"""stormlake: a PySpark lake for storm tracks and satellite imagery.

Raw best-track text becomes validated, classified observations and storm
fixes; landed raster files become per-file features; both are stored as
Parquet and answered with DataFrame and SQL queries.
"""

__version__ = "0.1.0"
