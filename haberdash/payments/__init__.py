"""Batch transformations that apply the payment provider's webhook events to orders."""
