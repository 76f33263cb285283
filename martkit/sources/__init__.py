"""Table specs, readers and writers for any file system that Spark can access."""
