"""Operators for preparing text corpora for language-model training.

Each module holds one operator (plain functions over DataFrames) and a
``*_job(spark, tables_dir)`` that runs it over the stored tables.
"""
