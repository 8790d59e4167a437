"""Column functions for URLs, anchor text, domains and crawl paths. All run in the JVM."""
