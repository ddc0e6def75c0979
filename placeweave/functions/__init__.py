"""Column expressions over crawl text, names, times and coordinates."""
