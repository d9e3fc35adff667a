"""Feature tables, incremental stores and end-to-end studies built from operators and models."""
