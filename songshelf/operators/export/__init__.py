"""Convert the JSON:API documents exported from the site into tables."""
