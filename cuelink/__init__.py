"""Record linkage of music usage reports to a song catalog, on Spark.

Licensees report what they played as messy title-and-writer lines; this
library links every line to its song in a catalog through a title-key index,
scores candidates by writer overlap and title edit distance, picks one
deterministic winner per report id, and checks the result against a
hand-matched sample.  Around that core sit data-quality audits, play
analytics, approximate summaries, graph clustering, a learned acceptance
model and streaming versions of the jobs.  Every operator takes and returns
DataFrames and runs on Spark's built-in expressions.
"""

__version__ = "0.1.0"
