"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and a thin query
``(spark, data_dir)`` that applies it to the tables of one data folder.
Nothing outside this subpackage imports it.
"""
