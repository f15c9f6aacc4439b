"""Composed pipelines: the warehouse layers, collector, refreshes, reports and runnable jobs."""
