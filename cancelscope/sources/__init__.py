"""Readers, writers and storage locations."""

from cancelscope.sources.storage import job_dir, shared_dir
from cancelscope.sources.tables import read_table, table_path

__all__ = ["job_dir", "read_table", "shared_dir", "table_path"]
