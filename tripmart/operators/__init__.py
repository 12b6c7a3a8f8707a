"""DataFrame transformations: summaries, checks, quality reports, requests."""
