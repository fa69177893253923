"""Reusable DataFrame operators with no domain knowledge."""

from scarcity.operators.dedup import keep_first
from scarcity.operators.distinct import distinct_counts, tagged_values
from scarcity.operators.grouping import smallest_spelling
from scarcity.operators.metrics import metrics_long, stacked_counts
from scarcity.operators.numbering import ensure_checkpoint_dir, number_rows
from scarcity.operators.topk import rows_of_top_groups, top_k

__all__ = [
    "distinct_counts",
    "ensure_checkpoint_dir",
    "keep_first",
    "metrics_long",
    "number_rows",
    "rows_of_top_groups",
    "smallest_spelling",
    "stacked_counts",
    "tagged_values",
    "top_k",
]
