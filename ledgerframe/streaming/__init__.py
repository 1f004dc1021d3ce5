"""Structured Streaming jobs over tables that arrive as files.

Every job reads its input folder as a file stream, keeps its state in the
checkpoint and in tables under its output folder, and can be stopped and
restarted at any point: a restarted micro-batch rewrites exactly the output it
owns, so nothing is lost or applied twice.
"""
