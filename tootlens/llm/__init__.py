"""Operators that prepare a text corpus for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a data folder.
"""
