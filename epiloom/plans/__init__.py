"""Warehouse build jobs: load, model, clean, publish, and the end-to-end pipeline."""
