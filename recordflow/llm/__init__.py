"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames;
``jobs`` applies them to a folder of tables.
"""
