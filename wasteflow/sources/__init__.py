"""Readers and writers: table loaders, key-value logs, snapshots and outboxes."""
