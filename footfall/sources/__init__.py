"""Data sources and sinks: text logs, the hit store, lookup tables and temporary storage."""
