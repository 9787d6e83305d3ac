"""Read and write posts, tables and models on any file system supported by Spark."""
