"""DataFrame transformations for pages, mentions, edges and map tables."""
