"""Idempotent batch jobs that write to an ``OutputFolder``. Each is safe to rerun, even after an interruption."""
