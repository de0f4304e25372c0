"""Preparation of text, pages and vectors for training language models.

Every operator takes a DataFrame and returns one. The functions of
(spark, folder) beside them run an operator over a whole stored table.
"""
