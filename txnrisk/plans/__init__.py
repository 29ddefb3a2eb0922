"""End-to-end jobs: the feature table, detection and reports."""
