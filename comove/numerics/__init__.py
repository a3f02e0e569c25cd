"""Small NumPy routines for the steps that SQL aggregates cannot express.

Each handles one pair, one model or one batch of rows inside a task. Spark builds, partitions
and combines their inputs and outputs.
"""
