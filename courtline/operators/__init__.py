"""DataFrame-to-DataFrame operators: decoding, validation, merges, links and analysis."""
