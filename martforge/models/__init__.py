"""Models trained on event and telemetry data. Each model uses only data from before its training cutoff."""
