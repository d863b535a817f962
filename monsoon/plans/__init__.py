"""Analyses and jobs.

Each module holds functions from DataFrames to DataFrames (no actions, no writes) and ``run_*``
jobs that take ``(spark, data_dir)``, read the landed tables of ``data_dir``, perform the
required writes below the session's shared folder, and return the result DataFrame.
"""
