"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``queries`` applies them to a folder of tables.
Words are runs of anything but ASCII white space unless a module says otherwise.
"""
