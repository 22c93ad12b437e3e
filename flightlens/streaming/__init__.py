"""Running forms of the questions on Structured Streaming."""
