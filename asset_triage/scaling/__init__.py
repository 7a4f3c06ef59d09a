"""DataFrame patterns that keep jobs parallel and restartable on large, skewed tables."""
