"""Runnable jobs over an export folder, and multi-stage pipelines."""
