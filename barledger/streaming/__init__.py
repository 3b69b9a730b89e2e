"""Structured Streaming jobs. Each takes a streaming DataFrame and writes its results to a store.

No job sets an event-time watermark, because arbitrarily late records must be processed. Callers
that can bound lateness may set one on a monitor's input stream so that Spark evicts old state.
"""
