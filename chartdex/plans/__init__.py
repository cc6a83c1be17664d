"""Jobs: each reads the stored tables of a data folder and composes operators.

Every public job takes ``(spark, root)`` where ``root`` is the folder holding
the tables, and returns a DataFrame.
"""
