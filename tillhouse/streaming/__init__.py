"""Structured Streaming jobs that process order messages.

Every job produces the same result regardless of micro-batch boundaries, and can be stopped at any
point. No job uses a watermark, because events can arrive days late and must never be dropped.
State is persisted on disk, either in the RocksDB state store or in date-partitioned tables.
"""
