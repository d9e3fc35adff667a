"""Predefined jobs that run on a fleet data directory.

Each job takes a Spark session and the data directory and returns a DataFrame. Jobs that write data
also take an ``output`` path, which defaults to a new directory under ``spark.checkpoint.dir``. If a
job can be expressed in SQL, the equivalent query follows it as a ``*_SQL`` constant.
"""
