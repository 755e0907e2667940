"""Writers: warehouse packages, reject tables, CSV exports, snapshots and staged tables."""
