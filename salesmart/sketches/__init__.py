"""Approximate queries using small, mergeable sketches, where exact results would require a full shuffle."""
