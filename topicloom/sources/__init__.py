"""Reading and writing tables: articles, the working set and word models."""
