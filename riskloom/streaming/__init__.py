"""Structured Streaming jobs that resume from checkpoints in the output directory."""
