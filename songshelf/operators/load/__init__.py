"""Batch loading: reconcile a batch against the authorities, build its requests and parse its log."""
