"""DataFrame operators: projections, running aggregates, ordering and keyed record logic."""
from tidewell.operators.keyed import content_fingerprints, first_delivery, latest_by_key
from tidewell.operators.order import drop_late_in_stream, late_records, on_time_records, with_high_mark

__all__ = [
    "content_fingerprints",
    "drop_late_in_stream",
    "first_delivery",
    "late_records",
    "latest_by_key",
    "on_time_records",
    "with_high_mark",
]
