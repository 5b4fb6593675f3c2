"""DataFrame-to-DataFrame operators that work the same in batch and streaming."""
