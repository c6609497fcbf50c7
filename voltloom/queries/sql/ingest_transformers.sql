SELECT * FROM transformer_snapshots
