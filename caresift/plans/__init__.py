"""Screening profiles, the fused screening plan and the jobs built on it."""
