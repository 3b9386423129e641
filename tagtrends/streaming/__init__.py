"""Streaming jobs that keep popularity tables current while dump rows arrive."""
