"""Sinks: console / log / discard row sinks, table appends and a keyed store."""
