"""Batch jobs that read raw input files and write reports or stored tables."""
