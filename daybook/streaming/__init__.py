"""Structured Streaming jobs: catch-up loading, page processing, counts, dedup, links.

Every stream runs with a checkpoint folder, so stopping it and starting it again with
the same checkpoint resumes where it stopped; sinks replace whole partitions or whole
small tables per micro-batch, so a replayed batch writes the same result again.
"""
