"""End-to-end batch jobs that read from sources, apply operators, and write and validate the results."""
