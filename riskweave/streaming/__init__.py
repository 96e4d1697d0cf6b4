"""Streaming upkeep of features as history rows arrive."""
