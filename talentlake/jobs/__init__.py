"""Runnable reports and builds, each a function of (spark, table folder).

The folder holds the stored tables as ``{name}.parquet``. Jobs that write
layers write them under the session's shared checkpoint folder (see
sources.workspace) and return what they wrote, read back.
"""

# The day the stored batch is processed; relative publication dates
# ('Publicada há 3 dias', 'ontem') count back from it.
RUN_DAY = "2024-11-13"
