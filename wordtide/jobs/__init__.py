"""End-to-end jobs. Each takes its input and sinks as arguments, so it can run on live or replayed data."""
