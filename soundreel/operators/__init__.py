"""Reusable relational building blocks."""

from soundreel.operators.broadcast import row_count_at_most
from soundreel.operators.graph import co_membership_pagerank, connected_components
from soundreel.operators.sequence import with_positions
from soundreel.operators.skew import hot_keys, split_hot_join
from soundreel.operators.stats import fit_aggregates, intercept, pearson, pearson_from_centred, slope
from soundreel.operators.topk import first_per_group, top_k

__all__ = [
    "co_membership_pagerank",
    "connected_components",
    "first_per_group",
    "hot_keys",
    "fit_aggregates",
    "intercept",
    "pearson",
    "pearson_from_centred",
    "row_count_at_most",
    "slope",
    "split_hot_join",
    "top_k",
    "with_positions",
]
