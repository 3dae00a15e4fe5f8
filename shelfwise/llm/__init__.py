"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator over DataFrames of documents, pages or
embeddings; ``jobs`` applies them to a folder of tables.
"""
