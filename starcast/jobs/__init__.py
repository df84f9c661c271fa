"""End-to-end jobs that generate reports from rating files."""
