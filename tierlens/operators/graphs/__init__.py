"""Graph algorithms implemented as joins and aggregations, so that no graph or neighbourhood has to fit in one task.

Iterative algorithms checkpoint their state to shared storage and collect only a few metrics to the driver. Where an
operator takes ``scope``, those columns identify independent graphs that are processed together.
"""
