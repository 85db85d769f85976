"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames with
its own parameters, and a function of ``(spark, folder)`` that applies it to a
whole table of a folder of Parquet tables.
"""
