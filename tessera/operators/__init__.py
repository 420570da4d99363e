"""DataFrame-to-DataFrame operators the warehouse jobs are composed of."""

from tessera.operators.dedup import latest_per_key
from tessera.operators.intervals import close_intervals, number_versions
from tessera.operators.keys import assign_dense_keys
from tessera.operators.lookup import left_lookup
from tessera.operators.conform import conform, stamp_load_time

__all__ = [
    "assign_dense_keys",
    "close_intervals",
    "conform",
    "latest_per_key",
    "left_lookup",
    "number_versions",
    "stamp_load_time",
]
