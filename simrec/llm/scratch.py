"""Intermediate corpus tables, written with the session's default Parquet settings.

Text and tokens repeat less than the ids in ratings data, so large Parquet dictionaries waste memory.
"""

from functools import partial

from simrec import workspace

materialize = partial(workspace.materialize, options={})
short_lived_tables = partial(workspace.short_lived_tables, options={})
