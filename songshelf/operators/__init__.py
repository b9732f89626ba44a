"""DataFrame-to-DataFrame transformations. They take no file paths and make no requests to the site."""
