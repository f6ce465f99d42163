"""Batch jobs that modify warehouse tables. Each is safe to interrupt and rerun."""
