"""Readers and writers for sheets, exported documents, scans, change sets and stored tables."""
