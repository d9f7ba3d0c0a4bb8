"""Operators that prepare text corpora for language-model training.

Each module holds one operator and a job of ``(spark, data_folder)`` that applies it to the
tables of a data folder. ``text``, ``tables`` and ``components`` hold what several share.
"""
