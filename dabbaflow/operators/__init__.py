"""Relational building blocks the reports share."""

from .ranking import global_rank, global_ranks, rank_in_group, top_distinct_values, top_per_group
from .sets import not_in_flags

__all__ = ["global_rank", "global_ranks", "rank_in_group", "top_distinct_values", "top_per_group", "not_in_flags"]
