"""Structured Streaming versions of the sales fact, daily revenue and payment flags."""
