"""Structured Streaming jobs: web visits, leads and deal versions as they arrive.

Each job is a streaming aggregation whose state lives in Spark's state
store under a checkpoint in the shared folder. Results are emitted in
update mode as absolute values per key and merged into a small published
result table (``funnelkit.streaming.results``); replaying a micro-batch
after a stop writes the same values again, so nothing is counted twice.
"""
