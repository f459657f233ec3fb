"""DataFrame transforms: first row per key, surrogate ids, customer segments
and the retention layout, and dimension additions."""
