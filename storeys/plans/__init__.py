"""Named jobs: each takes ``(spark, path)``, reads the tables under ``path`` and returns a DataFrame.

``catalog``, ``premises``, ``volumes`` and ``sales`` hold one job per report;
``bundles`` holds the jobs that write several reports in one run.
"""
