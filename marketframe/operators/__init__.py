"""DataFrame transformations shared by the jobs and reports.

They rely on two sizing assumptions. A stored symbol has at most one row per day, so its history is
bounded by the calendar and fits in one task. Any other group (a symbol's deliveries, a company, a
sector, an exchange, a batch) may be skewed enough to make up a third of its table, and is never
processed by a single task.
"""
