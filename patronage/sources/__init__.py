"""Table schemas, readers, loaders with quarantine, and online-order parsing."""
