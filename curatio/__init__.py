"""curatio: Spark jobs that audit, reconcile and export hand-curated measurement tables,
and search and screen the literature they come from."""

__version__ = "0.1.0"
