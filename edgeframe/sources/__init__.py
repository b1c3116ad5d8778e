"""Readers and writers for edge lists, text files and atomically updated tables."""
