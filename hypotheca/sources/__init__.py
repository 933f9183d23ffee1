"""Reading the stored tables and source files, and writing results."""
