"""Preparation of language-model training data from large text, page and vector tables.

Each module holds one operator as functions of DataFrames, and one job taking
``(spark, folder)`` that applies the operator to its whole table in that folder.
"""
