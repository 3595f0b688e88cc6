"""stratolake: an hourly weather-forecast lake and star schema on Apache Spark.

Forecast responses land as bronze JSON documents, are parsed and gated into
hourly silver rows, summarised per day into gold, and loaded into keyed
hourly and daily tables with first-wins and last-wins policies. A date-keyed
star schema, data-quality checks and dashboard queries sit on top. Every
operator is a DataFrame-to-DataFrame function; storage and raising stay at
the edges.
"""

__all__ = ["schemas", "session"]
