"""DataFrame-to-DataFrame transformations. Each processes all files, runs or stations at once."""
