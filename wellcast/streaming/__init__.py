"""Streaming jobs that incrementally update tables from incoming reports and CSV lines.

Each job reads its input table as a Parquet file stream and checkpoints under ``output_dir``, so a
rerun processes only new files. Late data is never dropped, and results are independent of
arrival order, batch boundaries and restarts.
"""
