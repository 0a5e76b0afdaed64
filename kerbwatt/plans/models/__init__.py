"""Statistical models on the star schema: expected adoption, estimated NO2 and zone segments."""
