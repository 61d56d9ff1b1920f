"""Jobs that write: archive, event table, session snapshots, views, exports."""
