"""Scalable, skew-tolerant query building blocks: checkpoints, joins, ranks and sequences."""
