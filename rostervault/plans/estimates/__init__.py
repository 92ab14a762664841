"""Low-cost approximate analytics using sketches and other compact summaries."""
