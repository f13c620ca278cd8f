"""Column functions: time, text and JSON helpers that stay JVM-side."""

from tidewater.functions import text, time

__all__ = ["text", "time"]
