"""Text-message notices for library consortia, computed with Apache Spark."""

from duebell.clock import Clock
from duebell.session import build_session
from duebell.sources.tables import Tables

__all__ = ["Clock", "Tables", "build_session"]
