"""Reusable table operators (DataFrame in, DataFrame out)."""

from .latest import latest_row_per_key
from .rollup import with_subtotal_label
from .topk import global_top_k, top_k_per_group

__all__ = ["latest_row_per_key", "with_subtotal_label", "global_top_k", "top_k_per_group"]
