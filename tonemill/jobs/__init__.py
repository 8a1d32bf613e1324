"""End-to-end batch jobs that take input tables and write their results to an output folder."""
