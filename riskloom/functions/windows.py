"""Window specifications shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec


def global_window() -> WindowSpec:
    """Return a single-partition window. Use only on per-column, per-class or per-model summaries."""
    return Window.partitionBy()


def preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)
