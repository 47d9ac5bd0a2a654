"""Spark-native analytics for temperature telemetry from pharmaceutical sites.

The package turns broker deliveries into validated, deduplicated raw events,
judges readings against temperature rules, finds excursions, builds the daily
compliance and batch traceability marts, gates their publication on data
checks, and answers audit, dashboard and pipeline-monitoring questions.
Every operator is a function from DataFrames to a DataFrame, so batch jobs and
Structured Streaming jobs share the same logic.
"""

__version__ = "0.1.0"
