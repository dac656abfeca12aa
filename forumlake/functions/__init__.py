"""Column expressions shared by the reports and pipelines."""

from forumlake.functions.dates import (
    day_boundaries,
    minute_boundaries,
    shifted_weekday_name,
    weekday_name,
    weekday_number,
)
from forumlake.functions.names import snake_case, snake_case_column
from forumlake.functions.numeric import (
    flag,
    rounded_percentage,
    truncated_mean,
)
from forumlake.functions.tags import tag_names

__all__ = [
    "day_boundaries",
    "minute_boundaries",
    "weekday_number",
    "weekday_name",
    "shifted_weekday_name",
    "snake_case",
    "snake_case_column",
    "flag",
    "rounded_percentage",
    "truncated_mean",
    "tag_names",
]
