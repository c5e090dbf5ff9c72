"""Data quality jobs for the manually maintained sources."""
