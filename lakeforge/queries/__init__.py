"""Ready-made jobs over a folder of raw entity tables.

Each public function takes ``(spark, folder)``, reads the raw tables it
needs from ``<folder>/<table>.parquet`` and returns the job's result as a
DataFrame.  Where the result can be stated in SQL, a ``*_SQL`` constant
beside the function states it over views named after the raw tables.
"""
