"""Cleaning, indexing and validation of the sheets in which catalogers describe a batch of items."""
