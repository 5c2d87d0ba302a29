"""Cluster runtime utilities: file system access, scratch storage and input size estimates."""
