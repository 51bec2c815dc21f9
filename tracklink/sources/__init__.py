"""Readers and writers: manifest folders, stored tables, JDBC and report sinks."""
