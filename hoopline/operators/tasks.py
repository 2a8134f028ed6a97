"""How many tasks share the rows of a large table.

Adaptive execution sizes tasks by compressed bytes. Sorted and grouped events
take many times more in memory, so a task's memory would grow with the table;
steps that hold a task's rows deal them over tasks counted by rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def task_count(df: DataFrame) -> int:
    """A task for every ``ROWS_PER_TASK`` rows, and at least one for every core. Counting a stored table reads its footers only."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
