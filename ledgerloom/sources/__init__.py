"""Input table readers and output writers that support reruns and failure recovery."""
