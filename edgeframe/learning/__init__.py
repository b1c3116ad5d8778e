"""Supervised models trained on labelled vertices and edges."""
