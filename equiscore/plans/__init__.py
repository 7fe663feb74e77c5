"""Named queries over a folder of tables, and the batch jobs that write tables."""
