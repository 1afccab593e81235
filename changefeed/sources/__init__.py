"""Readers and writers: lake tables, message streams, the event log, versioned state and dead letters."""
