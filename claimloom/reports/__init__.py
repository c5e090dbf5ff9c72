"""Reporting jobs for dashboards, insurers and employers."""
