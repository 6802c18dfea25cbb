"""End-to-end batch jobs. Each publishes its output atomically and is safe to rerun after an interruption."""
