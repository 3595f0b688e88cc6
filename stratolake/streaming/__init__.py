"""Structured Streaming: carry landed forecast documents through the lake as they arrive."""
