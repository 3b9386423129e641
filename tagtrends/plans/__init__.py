"""Runnable jobs: named queries over a staged dump root, and jobs that write results."""
