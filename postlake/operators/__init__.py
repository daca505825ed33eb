"""DataFrame → DataFrame operators over captured listings and raw snapshots."""
