"""Utilities for scalable query plans: checkpointing, task sizing and skew handling."""
