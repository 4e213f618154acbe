"""Batch jobs that write tables: compaction, archive maintenance and exports."""
