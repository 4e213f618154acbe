"""Column expressions: lenient casts, time-zone-independent time helpers and event predicates."""
