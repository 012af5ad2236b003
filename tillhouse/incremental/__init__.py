"""Incremental loads that apply daily changes to existing tables instead of rebuilding them.

Every merge is atomic and idempotent.
"""
