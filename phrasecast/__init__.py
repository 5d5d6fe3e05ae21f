"""phrasecast: phrase statistics and next-word suggestions on Apache Spark.

The library turns a text corpus into n-gram counts and a model of the most
frequent next words per context, answers prefix lookups with ranked and
highlighted suggestions (for one keyword, whole request logs or streams), and
folds user submissions back into the model.  Every job is a DataFrame plan of
built-in Spark expressions, so Catalyst and Tungsten pick the physical strategy.
"""

from phrasecast.params import ModelParams

__all__ = ["ModelParams"]
