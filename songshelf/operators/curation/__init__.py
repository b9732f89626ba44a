"""Suggestions for catalogers: duplicate detection, name disambiguation, and subject and year prediction."""
