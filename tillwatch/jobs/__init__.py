"""Multi-step batch jobs that read input data, transform it and write the results."""
