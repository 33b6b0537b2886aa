"""Preparation of training text: counting, cleaning, deduplication, formatting and packing.

Every operator takes a DataFrame and column names, ignores other columns, and
returns a DataFrame.  The module of an operator also holds the ready-made job
that reads a folder of tables (``documents``, ``labels``, ``pages``,
``benchmark``, ``conversations``) and applies it with production parameters.
"""
