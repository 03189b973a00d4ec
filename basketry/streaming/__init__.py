"""Incremental jobs that pick up newly arrived rows run after run."""
