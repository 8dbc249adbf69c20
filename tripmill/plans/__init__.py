"""The batch jobs that take trips from published files to warehouse tables."""
