"""Structured Streaming jobs that incrementally update Raw, Silver, Gold and the monitors."""
