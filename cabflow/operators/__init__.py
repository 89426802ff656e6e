"""DataFrame-to-DataFrame transformations: staging, keys, star schema, reports, checks."""
