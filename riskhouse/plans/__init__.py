"""Multi-step jobs: warehouse refresh, snapshots and restore, audit log, daily refresh."""
