"""Building blocks that several queries share and Spark does not offer as one call."""

from rentlens.operators.versions import dedup_by_key, newest_versions
from rentlens.operators.topk import top_k, top_k_with_ties, top_values
from rentlens.operators.skew import split_join
from rentlens.operators.ordering import group_prefix_sums, order_statistics, smaller_counts
from rentlens.operators.pairs import co_occurrence_pairs
from rentlens.operators.lineage import checkpoint_dir, cut_lineage

__all__ = [
    "dedup_by_key",
    "newest_versions",
    "top_k",
    "top_k_with_ties",
    "top_values",
    "split_join",
    "group_prefix_sums",
    "order_statistics",
    "smaller_counts",
    "co_occurrence_pairs",
    "checkpoint_dir",
    "cut_lineage",
]
