"""Path utilities, scratch directories and journals for any Hadoop-compatible file system."""
