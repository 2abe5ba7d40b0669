"""Runnable jobs: each takes (spark, root) - a session and the folder holding
the raw input tables - and returns a DataFrame. They fix the report presets
(date window, selections, as-of dates) and compose the operators."""
