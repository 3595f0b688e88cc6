"""Scans and sinks: input tables, the bronze/silver/gold lake, the forecast API and JDBC."""
