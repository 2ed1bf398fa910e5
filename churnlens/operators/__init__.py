"""DataFrame-to-DataFrame building blocks: flags, rates, uplift, segments, change feed."""
