"""admetrics: Spark jobs that load advertising-insights reports and monitor the loads."""

__version__ = "0.1.0"
