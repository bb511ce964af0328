"""Batch jobs that load, rebuild, merge into and optimize the layout of warehouse tables."""
