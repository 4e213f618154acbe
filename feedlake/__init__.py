"""Record a JSON event feed with redundant loggers, merge their logs and analyse the archive."""

from feedlake.sources.archive import Archive
from feedlake.sources.event_log import EventLog

__all__ = ["Archive", "EventLog"]
