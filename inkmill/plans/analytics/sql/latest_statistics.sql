FROM last_snapshots
