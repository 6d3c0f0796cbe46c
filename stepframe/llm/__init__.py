"""Preparation of text corpora for model training: extraction, filters, de-duplication, mixing and packing.

Every operator takes a DataFrame and column names and returns a DataFrame; ``jobs`` applies them to a folder of tables.
"""
