"""Read-only jobs that preview a load or audit the results of previous loads."""
