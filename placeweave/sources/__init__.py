"""Readers and writers for crawl archives, gazetteers, graph files and stored tables."""
