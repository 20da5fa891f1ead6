"""End-to-end plans that chain operators: ingest, balancing, projection,
forecasting and training."""
