"""General DataFrame operators, parameterised by column names."""
from aerolume.operators.shares import share_of_group
from aerolume.operators.nesting import nest_ordered
from aerolume.operators.sanitize import sanitize_non_finite

__all__ = [
    "share_of_group",
    "nest_ordered",
    "sanitize_non_finite",
]
