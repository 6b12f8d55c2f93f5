"""Outputs: text-line folders, append-only targets, batched delivery to a service."""
from feedkit.sinks.text import render_lines, write_lines

__all__ = ["write_lines", "render_lines"]
