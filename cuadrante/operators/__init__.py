"""DataFrame-to-DataFrame steps that the feed jobs compose."""
