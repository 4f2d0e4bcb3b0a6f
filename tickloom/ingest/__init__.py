"""Convert frames to messages and messages to rows. All transforms support batch and streaming."""
