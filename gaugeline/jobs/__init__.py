"""Job entry points. Each takes an input and an output directory, writes its results there and returns them.

Rerunning a streaming job with the same directory resumes it without losing or duplicating rows. A job's
keyword parameters are also its command-line options.
"""
