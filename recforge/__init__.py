"""recforge: a PySpark collaborative-filtering engine.

Ratings arrive as text exports, behaviour logs and topic messages. The engine parses them into
one typed rating table, fits matrix-factorisation models by alternating least squares, scores
and evaluates predictions, recommends top-N items, exports and versions models, and keeps models
fresh from a rating stream. Every job is a function from DataFrames (or paths) to DataFrames, so
Catalyst plans the work and the same code runs on a laptop or a large cluster.
"""

__all__ = []
