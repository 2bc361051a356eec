"""Streaming: what new calculations change, as they arrive."""

from storeys.streaming.newest import follow_newest_calcs, newest_calcs
from storeys.streaming.refresh import refresh_parts, refreshed_parts, touched_scopes

__all__ = ["follow_newest_calcs", "newest_calcs", "refresh_parts", "refreshed_parts", "touched_scopes"]
