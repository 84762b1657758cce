"""Structured Streaming jobs. None uses a watermark, because readings can arrive weeks late."""
