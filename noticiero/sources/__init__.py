"""Landed inputs: table loading, feed configuration, feed and page ingest, sinks."""
