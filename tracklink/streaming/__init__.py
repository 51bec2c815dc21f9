"""Incremental jobs with Structured Streaming: manifest inbox, status answers, monitors."""
