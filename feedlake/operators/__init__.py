"""Reusable DataFrame operators shared by the jobs, audits and reports."""
