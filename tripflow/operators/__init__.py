"""DataFrame -> DataFrame transforms of the trip pipeline."""
