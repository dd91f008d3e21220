"""DataFrame operators: cleaning, resampling, rolling features, merges and refresh."""
