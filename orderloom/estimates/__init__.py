"""Low-cost approximate queries using mergeable sketches."""
