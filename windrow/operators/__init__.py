"""Reusable, skew-resistant DataFrame operators that never process a hot key in a single task."""
