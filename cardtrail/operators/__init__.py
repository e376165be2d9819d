"""DataFrame transformations. Each takes its keys and settings as arguments and never mutates its input."""
