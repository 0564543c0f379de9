"""catchflow: PySpark jobs that turn fish-landing exports -- export lines,
zipped yearly archives, daily note files and wide monthly reports -- into
clean monthly tables of landed weight, first-hand value and line count.

Start from :mod:`catchflow.jobs` (one ``(spark, folder)`` function per job)
or compose the DataFrame operators in :mod:`catchflow.sources`,
:mod:`catchflow.operators` and :mod:`catchflow.plans`.
"""
