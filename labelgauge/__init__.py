"""labelgauge: dataset complexity and redundancy measures as Spark jobs.

A labelled dataset is a DataFrame with a feature array column ``features``
(array<double>), a ``label`` column of any atomic type and, optionally, one or
more grouping key columns (for example ``set_id``) so that many datasets are
measured in one pass.  Every operator is a function from DataFrame to
DataFrame; nothing is collected to the driver except catalogue-sized results.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
