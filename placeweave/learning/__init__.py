"""Models fitted to the crawl and to the place graph."""
