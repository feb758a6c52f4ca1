"""Published jobs.  Each ``*_job(spark, base, ...)`` reads the tables under ``base``, runs the
operators, writes its datasets where the job publishes any, and returns the result."""
