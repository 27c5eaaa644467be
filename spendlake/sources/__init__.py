"""Storage layer: input tables, the raw archive, date-partitioned tables and scratch space."""
