"""Lake table maintenance: merges, compaction, retention, imports and file reports."""
