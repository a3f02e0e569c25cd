"""Batch jobs. Each composes operators, writes its tables to a workspace and can be rerun after an interruption."""
