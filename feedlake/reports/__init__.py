"""Game analytics reports, computed directly from the stored archive."""
