"""Sessions, the shared scratch folder and file system access."""
