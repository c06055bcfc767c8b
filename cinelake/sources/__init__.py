"""Readers and writers: raw drops, stored tables, the lookup service, warehouse
snapshots, the legacy JSON cache and JDBC export."""
