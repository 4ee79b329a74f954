"""Pipelines that chain several jobs into one consistent update."""
