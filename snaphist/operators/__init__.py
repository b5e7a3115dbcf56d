"""DataFrame operators for any dataset that a `SnapshotSpec` describes."""
