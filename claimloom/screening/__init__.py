"""Screening jobs that support the investigation of suspicious claims."""
