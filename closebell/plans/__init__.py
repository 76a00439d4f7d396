"""End-to-end jobs that read from a lake, apply the operators and write back. All are safe to rerun."""
