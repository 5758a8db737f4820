"""Preparation of training data for language models: cleaning, de-duplication, scoring, mixing and packing.

Every module holds one operator that takes and returns DataFrames, and a thin
``*_query(spark, folder)`` that applies it to a whole table with production parameters.
"""
