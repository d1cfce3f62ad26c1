"""quotelake: a Spark-native loader and analytics library for daily stock quotes.

Raw provider responses are landed with a content hash and the run that
loaded them, promoted once per distinct content, flattened and cleansed
into open/high/low/close/volume bars, checked for quality, and turned
into rolling trend features and first-order Markov transition matrices.

Every transformation is a ``DataFrame -> DataFrame`` function on Spark's
built-in operators; ``quotelake.jobs`` wires them to the input tables.
"""

__all__ = ["jobs", "session"]
