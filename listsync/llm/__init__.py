"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (any table, any column
names); :mod:`listsync.llm.jobs` applies them to the standard tables. Outside
this package only :mod:`listsync.llm.components` is used, which needs nothing but
Spark.
"""
