"""Search, edit, audit and summarize a snapshot of the site's tables."""
