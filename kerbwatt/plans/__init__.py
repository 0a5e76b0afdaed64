"""Charger-planning jobs, organized by layer.

Modules contain DataFrame transformations. Each package's ``queries`` module runs them on a
directory of raw tables, and its ``sql`` directory holds independent reference queries for tests.
"""
