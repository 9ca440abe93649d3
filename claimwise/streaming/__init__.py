"""The claims jobs as Structured Streaming queries with exactly-once sinks."""
