"""Structured Streaming: keep the daily summary current as trips arrive."""
