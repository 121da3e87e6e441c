"""Jobs that combine operators and publish their results to a `Database` atomically."""
