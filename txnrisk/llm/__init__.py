"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operator that takes DataFrames, and beside it the job
``job(spark, data_dir)`` that applies it to the tables of a data folder.
"""
