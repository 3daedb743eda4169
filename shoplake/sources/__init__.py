"""Data sources and sinks: snapshots, the topic, the lake, the quarantine and tables."""
