"""Structured Streaming jobs that update stored tables as reports arrive.

No job sets a watermark: reports can arrive weeks late and duplicates months apart, and all must be
processed. State is keyed by record or period, so the state for any one key stays small.
"""
