"""Batch jobs that read inputs and write outputs, each safe to rerun after an interruption."""
