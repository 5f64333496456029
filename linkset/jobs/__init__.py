"""End-to-end batch jobs that read files or stored tables and write their results."""
