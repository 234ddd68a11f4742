"""Batch jobs. Each takes its inputs and output locations as arguments and is safe to rerun after an interruption."""
