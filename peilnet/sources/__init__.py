"""Sources and sinks: landed tables, page files, sheet exports, the outbox and table snapshots."""
