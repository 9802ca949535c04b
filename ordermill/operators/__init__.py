"""DataFrame operators: cleaning, marts, quality checks, monitoring and loading jobs."""
