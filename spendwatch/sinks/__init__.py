"""Replay-safe writers: topic folders, keyed and append-only document collections."""
