"""Analyses on the star schema: rankings, rollout plans, fleet, charger supply and air quality."""
