"""Runnable jobs: each takes a SparkSession and the folder of input tables and
returns a DataFrame. Jobs that write (lake layers, keyed tables, the warehouse)
write to a fresh folder under the session's shared folder and return what they
read back, so their result shows what was stored."""
