"""Serving layer: batched dashboard reads and text exports."""
