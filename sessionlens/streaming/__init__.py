"""Structured Streaming jobs that keep tables current as log lines arrive."""

from .hourly import current_hourly_tool_errors, hourly_tool_errors, maintain_hourly_tool_errors
from .sessions import StreamStore, current_sessions, maintain

__all__ = ["StreamStore", "current_hourly_tool_errors", "current_sessions", "hourly_tool_errors", "maintain", "maintain_hourly_tool_errors"]
