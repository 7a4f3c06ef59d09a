"""Job entry points. Each takes a Spark session and a folder of loaded tables, and uses the default settings.

Jobs that write take an optional output folder. Without one they write to a new folder under
`spark.checkpoint.dir`.
"""
