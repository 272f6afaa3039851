"""Storage for job outputs and intermediate tables on any Hadoop-compatible file system."""
