"""Restartable streaming jobs that keep a store's tables up to date.

No job uses a watermark: a new symbol arrives with a year of history and a redelivery may be weeks
late, and neither may be dropped. State with one row per symbol lives in Spark's state store.
Unbounded state lives in tables, from which each micro-batch reads only the affected range. Every
step is idempotent, so results don't depend on arrival order, micro-batch boundaries or restarts.
"""
