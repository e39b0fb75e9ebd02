"""Sources: drop directories, topics and landed raw tables."""
from tidewell.sources.topics import EARLIEST, LATEST, envelope_stream, envelope_table, kafka_stream, records_since

__all__ = [
    "EARLIEST",
    "LATEST",
    "envelope_stream",
    "envelope_table",
    "kafka_stream",
    "records_since",
]
