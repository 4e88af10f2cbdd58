"""Structured Streaming jobs and utilities to run, replay and supervise them."""
