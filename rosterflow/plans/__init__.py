"""End-to-end jobs. Each takes a session and a data directory, wires sources, operators and sinks, and returns a result.

Jobs that write output take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
