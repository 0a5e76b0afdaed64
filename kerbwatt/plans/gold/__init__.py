"""The gold layer: the star schema, the priority scores, the forecast and the payback model."""
