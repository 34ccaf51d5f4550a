"""Continuously maintained roll-ups over feeds that arrive as files."""
