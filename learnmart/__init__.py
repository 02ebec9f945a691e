"""learnmart: a Spark-native learning-analytics warehouse.

Raw course-activity extracts are loaded once with lineage and a line-count
audit, cleaned and typed with a flag for every repair, modelled as a star
schema under dense surrogate keys, and summarised into analytics tables.
A declarative data-quality framework checks every layer, keeps a history of
scored results, reports on it and stops the pipeline when a gate fails.

Everything is written as lazy DataFrame operators; only sinks and gates run
Spark jobs.
"""

__version__ = "0.1.0"
