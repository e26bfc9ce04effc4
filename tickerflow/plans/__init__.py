"""Marts, the analytic questions they answer, and the runnable jobs."""
