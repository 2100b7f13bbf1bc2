"""Batch jobs that read input paths and write to a directory. Reruns never duplicate rows."""
