"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns a ``DataStreamWriter`` with its sink configured;
:mod:`loanlake.streaming.runner` starts it. The jobs set no watermark because late records must not
be dropped. Restarting from the same checkpoint neither loses nor duplicates rows.
"""
