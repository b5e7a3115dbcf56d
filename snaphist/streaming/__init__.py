"""Structured Streaming jobs.

Each job returns a `DataStreamWriter` with its checkpoint location set, leaving the trigger to the caller;
`sinks.run_available_now` processes all available data. No job sets an event-time watermark, because
snapshots can arrive months late and late rows must not be dropped. Results are independent of
micro-batch boundaries, arrival order and restarts.
"""
