"""DataFrame-to-DataFrame building blocks of the topic-clustering jobs."""
