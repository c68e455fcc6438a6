"""Domain-independent distributed operators.

Each handles a case where the naive Spark expression would process an entire table, or all rows
for one key, in a single task.
"""
