"""Entry points that load, export and incrementally update stored tables."""
