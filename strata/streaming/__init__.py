"""Structured Streaming jobs over files arriving in a folder, with watermarks bounding state
and exactly-once sinks."""

from strata.streaming.windows import tumbling_window_aggregate

__all__ = ["tumbling_window_aggregate"]
