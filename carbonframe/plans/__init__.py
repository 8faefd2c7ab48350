"""The jobs, one package per subject.

In each package the topic modules hold functions from DataFrames to DataFrames, ``queries`` runs
them on a folder of Parquet tables, and ``sql`` states the same results in SQL for the tests.
"""
