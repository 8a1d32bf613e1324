"""Reusable query patterns that bound the work per task: size-checked broadcasts, salting, tiling and ranking."""
