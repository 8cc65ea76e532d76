"""General DataFrame operators with no table-specific names."""

from shelfsight.operators.filters import keep_active, role_cohort, exclude_keywords
from shelfsight.operators.joins import (
    restrict_to,
    require_lookup,
    optional_lookup,
    lookup_by,
    link_through,
    align_sources,
)
from shelfsight.operators.dedup import distinct_rows, first_per_key, latest_per_key, SortKey
from shelfsight.operators.windows import (
    group_lower_median,
    gap_to_previous,
    running_group_index,
    cluster_by_gap,
    position_in_group,
)
from shelfsight.operators.columns import rename_columns
from shelfsight.operators.scan import bin_clusters
from shelfsight.operators.graph import connected_components
from shelfsight.operators.quantiles import exact_quantiles

__all__ = [
    "keep_active",
    "role_cohort",
    "exclude_keywords",
    "restrict_to",
    "require_lookup",
    "optional_lookup",
    "lookup_by",
    "link_through",
    "align_sources",
    "distinct_rows",
    "first_per_key",
    "latest_per_key",
    "SortKey",
    "group_lower_median",
    "gap_to_previous",
    "running_group_index",
    "rename_columns",
    "bin_clusters",
    "cluster_by_gap",
    "position_in_group",
    "connected_components",
    "exact_quantiles",
]
