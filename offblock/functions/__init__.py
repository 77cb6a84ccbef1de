"""Generic column expressions. All run in the JVM and contain no flight-specific logic."""
