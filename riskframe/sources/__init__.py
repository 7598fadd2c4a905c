"""Read and write tables on any file system supported by Spark."""
