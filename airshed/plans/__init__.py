"""Analyses, each defined as a DataFrame transformation plus a ``(spark, data_dir)`` entry point.

Analyses expressible in SQL have a ``.sql`` file of the same name next to the code, and tests compare the two results.
"""
