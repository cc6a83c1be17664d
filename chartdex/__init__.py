"""chartdex: a Spark-native engine that turns daily snapshots of a ranked game
chart into a revenue-weighted index, with reports and title keyword mining.

Every operator takes and returns DataFrames; jobs in ``chartdex.plans`` read
tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
