"""DataFrame-to-DataFrame building blocks."""

from .aggregate import distinct_rows, drop_null_keys, group_max, group_sum
from .pairs import co_occurrence_counts
from .dedup import dedup_latest, earliest_per_key, first_non_null_description
from .ranking import position_in_group, top_n_per_group

__all__ = [
    "co_occurrence_counts",
    "dedup_latest",
    "distinct_rows",
    "drop_null_keys",
    "earliest_per_key",
    "first_non_null_description",
    "group_max",
    "group_sum",
    "position_in_group",
    "top_n_per_group",
]
