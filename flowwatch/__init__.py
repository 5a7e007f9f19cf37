"""Network anomaly and intrusion detection on Spark: batch jobs, streaming jobs and detectors."""
