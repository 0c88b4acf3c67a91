"""Generic row operators that the loads and reports share."""

from shoplake.operators.rows import (
    distinct_rows,
    empty_like,
    left_match,
    new_rows,
    rename,
    spread,
    top_k,
)

__all__ = ["distinct_rows", "empty_like", "left_match", "new_rows", "rename", "spread", "top_k"]
