"""Streaming jobs. Each processes the available input, updates an output table and returns that table.

A job restarted with the same ``output_dir`` resumes where it stopped. Results are independent of
micro-batch boundaries and arrival order, and no watermark drops late rows.
"""
