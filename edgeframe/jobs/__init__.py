"""End-to-end jobs that read from storage and publish their results back to it."""
