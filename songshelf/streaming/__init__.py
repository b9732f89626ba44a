"""Streaming queries that incrementally update stored tables from incoming sheets, lists, exports and log entries.

Each module provides ``writers`` (``build_writers`` in ``failure_rates``), which defines its streaming queries over a
``store`` folder, and a function that reads the result. Progress is checkpointed in the store and writes are
idempotent, so a restarted stream neither loses nor duplicates rows. Late rows are not dropped by default.
"""
