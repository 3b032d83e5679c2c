"""DataFrame-to-DataFrame transformations for the data lake."""
