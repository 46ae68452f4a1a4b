"""Input readers and table writers for any file system that Spark can access."""
