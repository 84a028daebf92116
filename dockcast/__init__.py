"""dockcast: station availability analytics and next-hour forecasting on Spark.

The package is a set of DataFrame -> DataFrame functions grouped by concern:

* ``dockcast.sources``    typed readers for the stored tables and landed feed documents
* ``dockcast.functions``  column expressions (timestamp parsing, calendar, JSON kinds, statistics)
* ``dockcast.operators``  ingestion, features, profiling, splits, models, diagnostics, scoring
* ``dockcast.plans``      end-to-end jobs that read a data folder and write their tables
* ``dockcast.streaming``  Structured Streaming forms of ingestion, hourly state and scoring
"""

from dockcast.config import DEFAULTS, Defaults

__all__ = ["DEFAULTS", "Defaults"]
