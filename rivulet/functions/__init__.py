"""Column expressions shared by the jobs: tokens and tags, little-endian
integers, strict number parsing and URL parts.  All are Spark built-ins."""
