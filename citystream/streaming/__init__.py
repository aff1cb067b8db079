"""Streaming jobs and the stateful streaming forms of the detectors."""
