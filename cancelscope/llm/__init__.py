"""Operators that prepare text, embeddings and web pages for model training.

Each module holds one operator over DataFrames and, at its end, the job that
applies it to a stored table with production parameters.
"""
