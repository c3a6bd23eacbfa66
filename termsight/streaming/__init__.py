"""Tables updated incrementally by Structured Streaming as feed data arrives."""
