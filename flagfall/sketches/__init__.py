"""Low-cost approximate queries with known error bounds, using mergeable sketches and random samples."""
