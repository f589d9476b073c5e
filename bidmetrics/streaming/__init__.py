"""The usage reports kept current with Structured Streaming.

Streams read log files as they land, in file order. No watermark is set, because late rows - some
arrive days after later events - must update the bucket of their own event time and are never
dropped; aggregation and deduplication state lives in the state store under the job's checkpoint,
which also records progress, so a restart after a stop neither loses nor double-counts rows. State
is kept in RocksDB unless the session names another state store.
"""
