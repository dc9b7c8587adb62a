"""Structured Streaming jobs that keep warehouse tables up to date as raw files land.

No job sets a watermark, because late-arriving rows must never be dropped. Results do not depend on
micro-batch boundaries, arrival order or restarts.
"""
