"""Spark jobs that turn a city's open data into a ranked, costed plan for new EV chargers."""

__version__ = "0.3.0"
