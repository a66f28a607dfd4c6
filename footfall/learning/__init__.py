"""Traffic models. Each is trained on one period, saved, and applied to later data."""
