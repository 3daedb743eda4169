"""Ingestion of topic messages into the lake and the quarantine, and maintenance jobs for both."""
