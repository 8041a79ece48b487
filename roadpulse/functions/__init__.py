"""Column expressions shared by the analyses; all run inside Spark's codegen."""

from roadpulse.functions.columns import (
    days_in_month,
    index_period,
    month_anchor,
    month_name,
    month_short,
    point_label,
    road_category_and_number,
    strip_all,
    title_case,
    volume_index,
    volume_index_from_sums,
)

__all__ = [
    "days_in_month",
    "index_period",
    "month_anchor",
    "month_name",
    "month_short",
    "point_label",
    "road_category_and_number",
    "strip_all",
    "title_case",
    "volume_index",
    "volume_index_from_sums",
]
