"""DataFrame transformations that process all matches and players at once."""
