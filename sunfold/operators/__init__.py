"""DataFrame -> DataFrame steps shared by the jobs and reports."""

from .clean import clean_observations, comfort_flags, comfort_score, drop_undated, recommended
from .dedupe import keep_last
from .keys import assign_ids, max_id, new_members
from .normalize import MissingColumnsError, missing_columns, normalize_history, require_columns
from .union import union_by_name

__all__ = [
    "MissingColumnsError",
    "assign_ids",
    "clean_observations",
    "comfort_flags",
    "comfort_score",
    "drop_undated",
    "keep_last",
    "max_id",
    "missing_columns",
    "new_members",
    "normalize_history",
    "recommended",
    "require_columns",
    "union_by_name",
]
