"""Relational building blocks that Spark has no single call for."""

from roadpulse.operators.relational import (
    attach_scalars,
    explicit_grid,
    first_row_per_key,
    ordered_distinct_list,
    top_per_group,
)

__all__ = [
    "attach_scalars",
    "explicit_grid",
    "first_row_per_key",
    "ordered_distinct_list",
    "top_per_group",
]
