"""Disaster-recovery cost analytics on Apache Spark.

The package turns raw disaster declarations, funding summaries, funded
public-assistance projects and landed open-data API pages into typed tables,
a joined fact table, exploration statistics and regression cost models.  Every
job is a lazy DataFrame plan so Catalyst prunes columns, pushes filters into
the Parquet scans and picks join strategies at run time.
"""

__all__ = ["jobs"]
