"""HTTP load tests: their settings (runs) and the outcome of every request (samples)."""
